WITH q AS (
  SELECT transaction_type,
         quantile_cont(CAST(amount_cad AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(amount_cad AS DOUBLE), 0.75) AS q3
  FROM txns WHERE amount_cad IS NOT NULL GROUP BY transaction_type
)
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.transaction_type, t.amount_cad, t.is_flagged,
       true AS is_anomaly
FROM txns t JOIN q ON t.transaction_type IS NOT DISTINCT FROM q.transaction_type
WHERE t.amount_cad IS NOT NULL
  AND (CAST(t.amount_cad AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
       OR CAST(t.amount_cad AS DOUBLE) > q.q3 + 3.0 * (q.q3 - q.q1))
ORDER BY t.amount_cad DESC
