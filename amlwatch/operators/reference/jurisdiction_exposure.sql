SELECT counterparty_country, count(*) AS txn_count,
       coalesce(CAST(sum(amount_cad) AS DECIMAL(38, 2)), 0) AS total_cad,
       CASE WHEN count(amount_cad) > 0 THEN CAST(sign(sum(amount_cad)) * ((CAST(abs(sum(amount_cad)) * 100 AS HUGEINT) * 2 + count(amount_cad)) // (2 * count(amount_cad))) AS DOUBLE) / 100 END AS avg_amount,
       count(*) FILTER (WHERE is_flagged) AS flagged,
       counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria') AS is_high_risk,
       CAST((CAST(count(*) FILTER (WHERE is_flagged) AS HUGEINT) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS flag_rate_pct
FROM txns WHERE counterparty_country IS NOT NULL
GROUP BY counterparty_country
ORDER BY total_cad DESC, counterparty_country
