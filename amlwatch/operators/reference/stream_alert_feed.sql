SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS alert_date, reason AS flag_reason, amount_cad, loaded_at
FROM (
  SELECT *,
    CASE
      WHEN transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
           AND amount_cad IN (5000, 10000, 15000, 20000, 25000, 50000) THEN 'ROUND_AMOUNT_CASH'
      WHEN transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
           AND amount_cad BETWEEN 9500.00 AND 9999.99 THEN 'STRUCTURING'
      WHEN counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria') AND amount_cad > 5000
           THEN 'HIGH_RISK_JURISDICTION'
    END AS reason
  FROM txns
) t
WHERE reason IS NOT NULL
