-- Structuring suspects: customers with two or more cash transactions in the
-- band just under the 10,000 reporting threshold, with customer context.
WITH near AS (
  SELECT customer_id,
         amount_cad,
         CASE WHEN transaction_date RLIKE '^[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]$'
              THEN try_to_date(transaction_date, 'yyyy-MM-dd') END AS txn_date
  FROM {transactions}
  WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
    AND amount_cad BETWEEN 9500.00 AND 9999.99
),
per_customer AS (
  SELECT customer_id,
         count(*) AS near_threshold_txns,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount,
         min(txn_date) AS first_txn,
         max(txn_date) AS last_txn
  FROM near
  GROUP BY customer_id
  HAVING count(*) >= 2
),
kyc AS (
  -- Re-sent KYC records are identical copies: one row per customer, keyed like the aggregate.
  SELECT customer_id, any_value(segment) AS segment, any_value(risk_rating) AS risk_rating
  FROM {customers}
  GROUP BY customer_id
)
SELECT p.customer_id,
       k.segment,
       k.risk_rating,
       p.near_threshold_txns,
       p.total_amount,
       CAST(CASE WHEN p.total_amount < 0 THEN -1 ELSE 1 END
            * ((abs(p.total_amount) * 200 + p.near_threshold_txns) DIV (2 * p.near_threshold_txns)) AS DOUBLE) / 100
         AS avg_amount,
       p.first_txn,
       p.last_txn
FROM per_customer p
JOIN kyc k ON p.customer_id = k.customer_id
ORDER BY near_threshold_txns DESC, total_amount DESC, customer_id
