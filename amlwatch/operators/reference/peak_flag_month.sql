WITH m AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS total_txns,
         count(*) FILTER (WHERE is_flagged) AS total_flag_count
  FROM (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS d, is_flagged FROM txns) x WHERE d IS NOT NULL GROUP BY 1
)
SELECT (SELECT month FROM m ORDER BY total_flag_count DESC, month LIMIT 1) AS peak_month,
       (SELECT max(total_flag_count) FROM m) AS peak_flags,
       (SELECT avg(total_flag_count * 100.0 / total_txns) FROM m) AS avg_monthly_flag_rate_pct
