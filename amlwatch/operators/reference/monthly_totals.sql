SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS total_txns,
       count(*) FILTER (WHERE is_flagged) AS total_flag_count, count(*) FILTER (WHERE is_flagged) / count(*) AS flag_rate
FROM (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS d, is_flagged FROM txns) x
WHERE d IS NOT NULL
GROUP BY 1
