SELECT customer_id, count(*) AS txn_count, CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount,
       CAST(sign(sum(amount_cad)) * ((CAST(abs(sum(amount_cad)) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) AS DOUBLE) / 100
         AS avg_amount
FROM txns
WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal') AND amount_cad BETWEEN 9500.00 AND 9999.99
GROUP BY customer_id
HAVING count(*) >= 2
ORDER BY txn_count DESC, customer_id
