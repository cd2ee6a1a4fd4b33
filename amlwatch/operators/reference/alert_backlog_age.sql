WITH open AS (
  SELECT assigned_to, alert_date, date_diff('day', alert_date, DATE '{as_of}') AS age
  FROM alerts WHERE status IS NULL OR status = 'Under Review'
)
SELECT assigned_to, count(*) AS open_alerts, min(alert_date) AS oldest_alert_date, max(age) AS max_age_days,
       CASE WHEN count(age) > 0 THEN
         CAST(sign(sum(age)) * ((CAST(abs(sum(age)) AS HUGEINT) * 20 + count(age)) // (2 * count(age))) AS DOUBLE) / 10
       END AS avg_age_days,
       count(*) FILTER (WHERE age > 30) AS over_age_limit
FROM open
GROUP BY assigned_to
