SELECT transaction_id, min(customer_id) AS customer_id, count(*) AS deliveries,
       count(DISTINCT (customer_id, transaction_date, transaction_type, channel, amount_cad, counterparty_country, is_flagged, flag_reason)) AS distinct_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CASE WHEN count(DISTINCT (customer_id, transaction_date, transaction_type, channel, amount_cad, counterparty_country, is_flagged, flag_reason, loaded_at)) = 1 THEN 'identical copies'
            WHEN count(DISTINCT (customer_id, transaction_date, transaction_type, channel, amount_cad, counterparty_country, is_flagged, flag_reason)) = 1 THEN 're-sent'
            ELSE 'corrected' END AS kind
FROM txns
GROUP BY transaction_id
HAVING count(*) > 1
