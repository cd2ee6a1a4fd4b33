WITH m AS (
  SELECT strftime(d, '%Y-%m') AS month, transaction_type, count(*) AS txn_count,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS total_amount, count(*) FILTER (WHERE is_flagged) AS flagged_count
  FROM (SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS d, transaction_type, amount_cad, is_flagged FROM txns) x
  WHERE d IS NOT NULL
  GROUP BY 1, 2
),
r AS (SELECT *, (CAST(flagged_count AS HUGEINT) * 20000 + txn_count) // (2 * txn_count) AS bp FROM m)
SELECT month, transaction_type, txn_count, total_amount, flagged_count, CAST(bp AS DOUBLE) / 100 AS flag_rate_pct,
       sum(txn_count) OVER (PARTITION BY transaction_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_count,
       CAST((2 * sum(bp) OVER w + count(*) OVER w) // (2 * count(*) OVER w) AS DOUBLE) / 100 AS rolling_3m_flag_rate
FROM r
WINDOW w AS (PARTITION BY transaction_type ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY month, total_amount DESC
