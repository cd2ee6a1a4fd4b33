SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS transaction_date,
       nullif(transaction_type, '') AS transaction_type, nullif(channel, '') AS channel, amount_cad,
       nullif(counterparty_country, '') AS counterparty_country, is_flagged, nullif(flag_reason, '') AS flag_reason,
       loaded_at
FROM txns
