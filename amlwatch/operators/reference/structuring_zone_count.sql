SELECT count(*) AS zone_txns FROM txns
WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal') AND amount_cad >= 9500 AND amount_cad < 10000
