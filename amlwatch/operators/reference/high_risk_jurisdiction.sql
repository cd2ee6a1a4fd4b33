WITH kyc AS (SELECT DISTINCT customer_id, risk_rating, is_pep FROM customers)
SELECT t.customer_id, k.risk_rating, k.is_pep, t.counterparty_country, count(*) AS txn_count,
       CAST(sum(t.amount_cad) AS DECIMAL(38, 2)) AS total_exposure_cad, max(t.amount_cad) AS largest_single_txn,
       count(*) FILTER (WHERE t.is_flagged) AS already_flagged,
       count(*) FILTER (WHERE NOT t.is_flagged) AS unflagged_exposure
FROM txns t JOIN kyc k USING (customer_id)
WHERE t.counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria') AND t.amount_cad > 5000
GROUP BY t.customer_id, k.risk_rating, k.is_pep, t.counterparty_country
ORDER BY total_exposure_cad DESC, t.customer_id, t.counterparty_country
