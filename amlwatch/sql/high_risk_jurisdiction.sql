-- Exposure above 5,000 to high-risk jurisdictions per customer and country,
-- and how much of it the upstream monitoring already flagged.  Transactions
-- are aggregated before they meet the customer table.
WITH exposure AS (
  SELECT customer_id,
         counterparty_country,
         count(*) AS txn_count,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_exposure_cad,
         max(amount_cad) AS largest_single_txn,
         count_if(is_flagged) AS already_flagged,
         count_if(NOT is_flagged) AS unflagged_exposure
  FROM {transactions}
  WHERE counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria')
    AND amount_cad > 5000
  GROUP BY customer_id, counterparty_country
),
kyc AS (
  -- Re-sent KYC records are identical copies: one row per customer, keyed like the aggregate.
  SELECT customer_id, any_value(risk_rating) AS risk_rating, any_value(is_pep) AS is_pep
  FROM {customers}
  GROUP BY customer_id
)
SELECT e.customer_id,
       k.risk_rating,
       k.is_pep,
       e.counterparty_country,
       e.txn_count,
       e.total_exposure_cad,
       e.largest_single_txn,
       e.already_flagged,
       e.unflagged_exposure
FROM exposure e
JOIN kyc k ON e.customer_id = k.customer_id
ORDER BY total_exposure_cad DESC, customer_id, counterparty_country
