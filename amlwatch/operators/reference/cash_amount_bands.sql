SELECT band AS amount_band, count(*) AS count, CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount,
       bool_or(coalesce(amount_cad >= 9500 AND amount_cad < 10000, false)) AS structuring_zone
FROM (
  SELECT amount_cad,
    CASE WHEN amount_cad < 1000 THEN '< $1K'
         WHEN amount_cad < 5000 THEN '$1K–$5K'
         WHEN amount_cad < 9000 THEN '$5K–$9K'
         WHEN amount_cad < 9500 THEN '$9K–$9.5K'
         WHEN amount_cad < 10000 THEN '$9.5K–$9.999K ⚠'
         WHEN amount_cad = 10000 THEN '= $10K (Threshold)'
         WHEN amount_cad < 25000 THEN '$10K–$25K'
         ELSE '> $25K' END AS band
  FROM txns WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
) b
GROUP BY band
ORDER BY count DESC, amount_band
