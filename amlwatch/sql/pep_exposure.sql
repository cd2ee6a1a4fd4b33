-- Politically exposed customers with transactions, for enhanced due
-- diligence.  Activity is aggregated per customer before the join.
WITH pep AS (
  -- Re-sent KYC records are identical copies: one row per customer.
  SELECT customer_id, any_value(segment) AS segment, any_value(country_of_origin) AS country_of_origin,
         any_value(risk_rating) AS risk_rating
  FROM {customers}
  WHERE is_pep
  GROUP BY customer_id
),
activity AS (
  SELECT customer_id,
         count(*) AS total_transactions,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_volume_cad,
         count(amount_cad) AS priced,
         count_if(is_flagged) AS flagged_count,
         max(amount_cad) AS largest_single_txn,
         count(DISTINCT counterparty_country) AS distinct_countries
  FROM {transactions}
  GROUP BY customer_id
)
SELECT p.customer_id,
       p.segment,
       p.country_of_origin,
       p.risk_rating,
       a.total_transactions,
       a.total_volume_cad,
       CASE WHEN a.priced > 0 THEN
         CAST(CASE WHEN a.total_volume_cad < 0 THEN -1 ELSE 1 END
              * ((abs(a.total_volume_cad) * 200 + a.priced) DIV (2 * a.priced)) AS DOUBLE) / 100
       END AS avg_transaction_cad,
       a.flagged_count,
       a.largest_single_txn,
       a.distinct_countries
FROM pep p
JOIN activity a ON p.customer_id = a.customer_id
ORDER BY total_volume_cad DESC NULLS LAST, customer_id
