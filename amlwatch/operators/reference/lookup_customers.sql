SELECT DISTINCT * FROM customers WHERE customer_id IN ({ids})
