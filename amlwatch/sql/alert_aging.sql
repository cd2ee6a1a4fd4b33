-- Alert queue by analyst and status: counts, amounts and each status's share
-- of the analyst's queue.  The window runs over the small grouped result.
WITH queue AS (
  SELECT assigned_to,
         status,
         count(*) AS alert_count,
         count(amount_cad) AS priced,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount
  FROM {alerts}
  GROUP BY assigned_to, status
),
shares AS (
  SELECT *, sum(alert_count) OVER (PARTITION BY assigned_to) AS analyst_total FROM queue
)
SELECT assigned_to,
       status,
       alert_count,
       CASE WHEN priced > 0 THEN
         CAST(CASE WHEN total_amount < 0 THEN -1 ELSE 1 END
              * ((abs(total_amount) * 200 + priced) DIV (2 * priced)) AS DOUBLE) / 100
       END AS avg_amount,
       total_amount,
       CAST((alert_count * 2000 + analyst_total) DIV (2 * analyst_total) AS DOUBLE) / 10 AS pct_of_analyst_queue
FROM shares
ORDER BY assigned_to, alert_count DESC, status
