SELECT * FROM txns WHERE transaction_id IN ({ids})
