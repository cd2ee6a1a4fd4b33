SELECT transaction_id, customer_id, transaction_date, transaction_type, channel, amount_cad, counterparty_country,
       is_flagged, flag_reason, loaded_at,
       coalesce(counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria'), false) AS is_high_risk_jurisdiction
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(transaction_date, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
              THEN try_cast(transaction_date AS DATE) END AS _d
  FROM txns
) t
WHERE {where}
