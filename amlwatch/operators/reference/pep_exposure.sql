WITH pep AS (SELECT DISTINCT customer_id, segment, country_of_origin, risk_rating FROM customers WHERE is_pep),
act AS (
  SELECT customer_id, count(*) AS total_transactions, CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_volume_cad,
         count(amount_cad) AS priced, count(*) FILTER (WHERE is_flagged) AS flagged_count,
         max(amount_cad) AS largest_single_txn, count(DISTINCT counterparty_country) AS distinct_countries
  FROM txns GROUP BY customer_id
)
SELECT p.customer_id, p.segment, p.country_of_origin, p.risk_rating, a.total_transactions, a.total_volume_cad,
       CASE WHEN a.priced > 0 THEN CAST(sign(a.total_volume_cad) * ((CAST(abs(a.total_volume_cad) * 100 AS HUGEINT) * 2 + a.priced) // (2 * a.priced)) AS DOUBLE) / 100 END AS avg_transaction_cad, a.flagged_count, a.largest_single_txn,
       a.distinct_countries
FROM pep p JOIN act a USING (customer_id)
ORDER BY total_volume_cad DESC NULLS LAST, customer_id
