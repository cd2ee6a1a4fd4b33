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
psi AS (SELECT sum((c - b) * ln(c / b)) AS psi FROM f)
SELECT psi.psi, (SELECT count(*) FROM ref) AS baseline_rows, (SELECT count(*) FROM cur) AS current_rows FROM psi
