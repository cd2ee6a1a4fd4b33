WITH passing AS (SELECT * FROM txns WHERE {where}),
total AS (SELECT count(*) AS total FROM passing)
SELECT transaction_id, customer_id, transaction_date, transaction_type, amount_cad, counterparty_country, is_flagged,
       loaded_at, CAST({page} AS INTEGER) AS page, CAST({size} AS INTEGER) AS size, total.total,
       CAST(ceil(total.total / {size}) AS INTEGER) AS total_pages
FROM (SELECT * FROM passing ORDER BY transaction_id, loaded_at LIMIT {size} OFFSET {offset}) p, total
