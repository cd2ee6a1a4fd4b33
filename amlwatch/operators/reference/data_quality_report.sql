WITH c AS (
  SELECT 'Missing transaction_type' AS "check", (SELECT count(*) FROM txns WHERE transaction_type IS NULL) AS count, 'High' AS severity
  UNION ALL SELECT 'Non-positive transaction amounts', (SELECT count(*) FROM txns WHERE amount_cad <= 0), 'High'
  UNION ALL SELECT 'Future-dated transactions',
    (SELECT count(*) FROM txns
     WHERE regexp_full_match(transaction_date, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
       AND try_cast(transaction_date AS DATE) > DATE '{as_of}'), 'Medium'
  UNION ALL SELECT 'Customers with zero transactions',
    (SELECT count(DISTINCT customer_id) FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM txns WHERE customer_id IS NOT NULL)), 'Low'
),
nz AS (SELECT * FROM c WHERE count > 0)
SELECT "check", count, severity, count(*) OVER () AS total_issues,
       count(*) FILTER (WHERE severity = 'High') OVER () AS high_severity,
       CAST(((8 - count(*) OVER ()) * 2000 + 8) // 16 AS DOUBLE) / 10 AS data_quality_score
FROM nz
