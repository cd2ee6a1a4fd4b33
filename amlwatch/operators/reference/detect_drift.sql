WITH ref AS (SELECT CAST(amount_cad AS DOUBLE) AS x FROM txns WHERE loaded_at < TIMESTAMPTZ '{cutoff}' AND amount_cad IS NOT NULL),
cur AS (SELECT CAST(amount_cad AS DOUBLE) AS x FROM txns WHERE loaded_at >= TIMESTAMPTZ '{cutoff}' AND amount_cad IS NOT NULL),
q AS (SELECT quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM ref),
rb AS (SELECT len(list_filter(q.edges, lambda e: e <= ref.x)) AS k FROM ref, q),
cb AS (SELECT len(list_filter(q.edges, lambda e: e <= cur.x)) AS k FROM cur, q),
s AS (
  SELECT r.k,
         (SELECT count(*) FROM rb WHERE rb.k = r.k) / (SELECT count(*) FROM ref) AS b,
         (SELECT count(*) FROM cb WHERE cb.k = r.k) / (SELECT count(*) FROM cur) AS c
  FROM range(10) r(k)
),
f AS (SELECT CASE WHEN b = 0 THEN 0.0001 ELSE b END AS b, CASE WHEN c = 0 THEN 0.0001 ELSE c END AS c FROM s),
psi AS (SELECT sum((c - b) * ln(c / b)) AS psi FROM f),
bs AS (SELECT avg(CAST(amount_cad AS DOUBLE)) AS amount_mean, count(*) FILTER (WHERE is_flagged) / count(*) AS flag_rate,
              count(*) FILTER (WHERE flag_reason = 'STRUCTURING') / count(*) AS structuring_rate
       FROM txns WHERE loaded_at < TIMESTAMPTZ '{cutoff}'),
cs AS (SELECT avg(CAST(amount_cad AS DOUBLE)) AS amount_mean, count(*) FILTER (WHERE is_flagged) / count(*) AS flag_rate,
              count(*) FILTER (WHERE flag_reason = 'STRUCTURING') / count(*) AS structuring_rate
       FROM txns WHERE loaded_at >= TIMESTAMPTZ '{cutoff}'),
m AS (
  SELECT 'flag_rate' AS metric, bs.flag_rate AS b, cs.flag_rate AS c, 0.05 AS t FROM bs, cs
  UNION ALL SELECT 'structuring_rate', bs.structuring_rate, cs.structuring_rate, 0.30 FROM bs, cs
  UNION ALL SELECT 'amount_mean', bs.amount_mean, cs.amount_mean, 0.20 FROM bs, cs
),
drift AS (
  SELECT 'transaction_amount_distribution' AS metric,
         CASE WHEN psi > 0.3 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
         0.0 AS baseline, round(psi, 4) AS current, 0.0 AS pct_change,
         printf('Amount distribution shift: PSI=%.4f', psi) AS message
  FROM psi WHERE psi >= 0.2
  UNION ALL
  SELECT metric, CASE WHEN abs(c - b) / b > 2 * t THEN 'CRITICAL' ELSE 'WARNING' END,
         round(b, 4), round(c, 4), round(100 * abs(c - b) / b, 1),
         printf('%s changed by %.1f%%', metric, 100 * abs(c - b) / b)
  FROM m WHERE b IS NOT NULL AND b <> 0 AND c IS NOT NULL AND abs(c - b) / b >= t
)
SELECT metric, severity, baseline, current, pct_change, message FROM drift
