WITH near AS (
  SELECT customer_id, amount_cad, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS d
  FROM txns
  WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal') AND amount_cad BETWEEN 9500.00 AND 9999.99
),
agg AS (
  SELECT customer_id, count(*) AS n, CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total, min(d) AS first_txn, max(d) AS last_txn
  FROM near GROUP BY customer_id HAVING count(*) >= 2
),
kyc AS (SELECT DISTINCT customer_id, segment, risk_rating FROM customers)
SELECT a.customer_id, k.segment, k.risk_rating, a.n AS near_threshold_txns, a.total AS total_amount,
       CASE WHEN a.n > 0 THEN CAST(sign(a.total) * ((CAST(abs(a.total) * 100 AS HUGEINT) * 2 + a.n) // (2 * a.n)) AS DOUBLE) / 100 END AS avg_amount, a.first_txn, a.last_txn
FROM agg a JOIN kyc k USING (customer_id)
ORDER BY near_threshold_txns DESC, total_amount DESC, customer_id
