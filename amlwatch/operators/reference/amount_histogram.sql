WITH p AS (SELECT quantile_cont(CAST(amount_cad AS DOUBLE), 0.99) AS p99 FROM txns WHERE amount_cad IS NOT NULL),
kept AS (SELECT t.* FROM txns t, p WHERE t.amount_cad IS NOT NULL AND CAST(t.amount_cad AS DOUBLE) < p.p99),
r AS (SELECT min(amount_cad) AS lo, max(amount_cad) AS hi FROM kept),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1
              ELSE least(50, 1 + (CAST((k.amount_cad - r.lo) * 100 AS HUGEINT) * 50) // CAST((r.hi - r.lo) * 100 AS HUGEINT))
         END AS bin,
         k.transaction_type, k.is_flagged, r.lo, r.hi
  FROM kept k, r
)
SELECT CAST(bin AS INTEGER) AS bin,
       CAST(lo AS DOUBLE) + (bin - 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS bin_low,
       CAST(lo AS DOUBLE) + bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS bin_high,
       transaction_type, is_flagged, count(*) AS count
FROM b GROUP BY bin, lo, hi, transaction_type, is_flagged
