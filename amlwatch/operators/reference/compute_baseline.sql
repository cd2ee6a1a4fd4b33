WITH b AS (SELECT * FROM txns WHERE loaded_at < TIMESTAMPTZ '{cutoff}'),
a AS (SELECT CAST(amount_cad AS DOUBLE) AS x FROM b WHERE amount_cad IS NOT NULL),
q AS (
  SELECT quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
         quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM a
),
bins AS (SELECT len(list_filter(q.edges, lambda e: e <= a.x)) AS k FROM a, q),
shares AS (
  SELECT list((SELECT count(*) FROM bins WHERE bins.k = r.k) / (SELECT count(*) FROM a) ORDER BY r.k) AS bin_shares
  FROM range(10) r(k)
)
SELECT TIMESTAMPTZ '{computed_at}' AS computed_at,
       (SELECT count(*) FROM b) AS n_records,
       (SELECT avg(x) FROM a) AS amount_mean,
       (SELECT stddev_samp(x) FROM a) AS amount_std,
       q.p50 AS amount_p50, q.p95 AS amount_p95, q.p99 AS amount_p99,
       (SELECT count(*) FILTER (WHERE is_flagged) / count(*) FROM b) AS flag_rate,
       (SELECT count(*) FILTER (WHERE flag_reason = 'STRUCTURING') / count(*) FROM b) AS structuring_rate,
       (SELECT count(*) FILTER (WHERE flag_reason = 'HIGH_RISK_JURISDICTION') / count(*) FROM b) AS hrc_rate,
       q.edges AS inner_edges,
       shares.bin_shares
FROM q, shares
