WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE amount_cad IS NULL) AS null_amounts,
         count(*) FILTER (WHERE amount_cad <= 0) AS non_positive,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END) IS NULL) AS bad_dates,
         count(*) - count(DISTINCT transaction_id) AS dups,
         count(*) FILTER (WHERE transaction_type IS NULL) AS null_types
  FROM txns
),
k AS (
  SELECT 'no_null_amounts' AS "check", null_amounts = 0 AS passed, null_amounts AS failed_count FROM c
  UNION ALL SELECT 'positive_amounts', non_positive = 0 AND null_amounts = 0, non_positive FROM c
  UNION ALL SELECT 'valid_dates', bad_dates = 0, bad_dates FROM c
  UNION ALL SELECT 'no_duplicate_txn_ids', dups = 0, dups FROM c
  UNION ALL SELECT 'valid_transaction_types', null_types = 0, null_types FROM c
)
SELECT "check", passed, failed_count, bool_and(passed) OVER () AS overall_passed,
       CAST(count(*) FILTER (WHERE passed) OVER () * 20 AS DOUBLE) AS quality_score
FROM k
