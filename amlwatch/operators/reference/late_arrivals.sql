WITH d AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, date_diff('day', CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END, CAST(loaded_at AS DATE)) AS delay FROM txns
)
SELECT CAST(date_trunc('month', load_day) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7) AS late_rows,
       CAST((CAST(count(*) FILTER (WHERE delay > 7) AS HUGEINT) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS late_pct,
       max(delay) FILTER (WHERE delay > 7) AS max_delay_days
FROM d
GROUP BY 1
