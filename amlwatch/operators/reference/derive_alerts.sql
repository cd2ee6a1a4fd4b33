SELECT 'ALT-' || transaction_id AS alert_id, transaction_id, customer_id,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS alert_date,
       flag_reason, amount_cad, 'Under Review' AS status, CAST(NULL AS VARCHAR) AS assigned_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY loaded_at DESC, amount_cad DESC NULLS LAST) AS rn
  FROM txns WHERE is_flagged
) t
WHERE rn = 1
