-- Monthly volume and flag rate per transaction type with a running count and
-- a three-month rolling flag rate over the months present.  Rates are kept
-- as integer basis points so every rounding is exact half-up.
WITH dated AS (
  SELECT CASE WHEN transaction_date RLIKE '^[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]$'
              THEN try_to_date(transaction_date, 'yyyy-MM-dd') END AS txn_date,
         transaction_type,
         amount_cad,
         is_flagged
  FROM {transactions}
),
monthly AS (
  SELECT date_format(txn_date, 'yyyy-MM') AS month,
         transaction_type,
         count(*) AS txn_count,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount,
         count_if(is_flagged) AS flagged_count
  FROM dated
  WHERE txn_date IS NOT NULL
  GROUP BY date_format(txn_date, 'yyyy-MM'), transaction_type
),
rated AS (
  SELECT *, (flagged_count * 20000 + txn_count) DIV (2 * txn_count) AS rate_bp FROM monthly
),
rolled AS (
  SELECT *,
         sum(txn_count) OVER (PARTITION BY transaction_type ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_count,
         sum(rate_bp) OVER (PARTITION BY transaction_type ORDER BY month
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rate_bp_3m,
         count(*) OVER (PARTITION BY transaction_type ORDER BY month
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS months_3m
  FROM rated
)
SELECT month,
       transaction_type,
       txn_count,
       total_amount,
       flagged_count,
       CAST(rate_bp AS DOUBLE) / 100 AS flag_rate_pct,
       cumulative_count,
       CAST((rate_bp_3m * 2 + months_3m) DIV (2 * months_3m) AS DOUBLE) / 100 AS rolling_3m_flag_rate
FROM rolled
ORDER BY month, total_amount DESC NULLS LAST, transaction_type
