WITH dated AS (
  SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS transaction_date FROM txns
)
SELECT transaction_id, customer_id, transaction_date,
       count(*) OVER (PARTITION BY customer_id ORDER BY transaction_date
                      RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
       + row_number() OVER (PARTITION BY customer_id, transaction_date ORDER BY transaction_id) AS rolling_count
FROM dated
WHERE transaction_date IS NOT NULL
