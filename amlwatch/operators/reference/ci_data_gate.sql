SELECT count(*) AS row_count, min(amount_cad) AS min_amount,
       count(*) FILTER (WHERE amount_cad IS NULL) AS null_amounts,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END) IS NULL) AS missing_dates,
       count(*) > 0 AND count(*) FILTER (WHERE amount_cad IS NULL) = 0 AND coalesce(min(amount_cad) > 0, false)
         AND count(*) FILTER (WHERE (CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END) IS NULL) = 0 AS passed
FROM txns
