WITH g AS (
  SELECT assigned_to, status, count(*) AS alert_count, count(amount_cad) AS priced,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount
  FROM alerts GROUP BY assigned_to, status
)
SELECT assigned_to, status, alert_count, CASE WHEN priced > 0 THEN CAST(sign(total_amount) * ((CAST(abs(total_amount) * 100 AS HUGEINT) * 2 + priced) // (2 * priced)) AS DOUBLE) / 100 END AS avg_amount, total_amount,
       CAST((CAST(alert_count AS HUGEINT) * 2000 + sum(alert_count) OVER (PARTITION BY assigned_to))
            // (2 * sum(alert_count) OVER (PARTITION BY assigned_to)) AS DOUBLE) / 10 AS pct_of_analyst_queue
FROM g
ORDER BY assigned_to, alert_count DESC
