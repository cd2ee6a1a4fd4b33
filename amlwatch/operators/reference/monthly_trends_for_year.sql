SELECT CAST(date_trunc('month', d) AS DATE) AS month, transaction_type, count(*) AS txn_count,
       CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount, count(*) FILTER (WHERE is_flagged) AS flag_count,
       count(*) FILTER (WHERE is_flagged) / count(*) AS flag_rate
FROM (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]') THEN try_cast(transaction_date AS DATE) END AS d, transaction_type, amount_cad, is_flagged FROM txns) x
WHERE d IS NOT NULL AND year(d) = {year}
GROUP BY 1, 2
