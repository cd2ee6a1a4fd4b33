WITH base AS (
  SELECT channel, quantile_cont(CAST(amount_cad AS DOUBLE), 0.5) AS baseline_median
  FROM txns WHERE loaded_at < TIMESTAMPTZ '{cutoff}' AND amount_cad IS NOT NULL
  GROUP BY channel
),
days AS (
  SELECT channel, CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
         quantile_cont(CAST(amount_cad AS DOUBLE), 0.5) AS median_amount
  FROM txns WHERE loaded_at >= TIMESTAMPTZ '{cutoff}' AND amount_cad IS NOT NULL
  GROUP BY channel, CAST(loaded_at AS DATE)
)
SELECT d.channel, d.load_date, d.rows, d.median_amount, b.baseline_median,
       CASE WHEN b.baseline_median > 0 THEN d.median_amount / b.baseline_median END AS ratio,
       coalesce(d.median_amount / b.baseline_median >= 5.0 OR d.median_amount / b.baseline_median <= 0.2, false)
         AND coalesce(b.baseline_median > 0, false) AS shifted
FROM days d LEFT JOIN base b ON d.channel IS NOT DISTINCT FROM b.channel
