WITH cu AS (SELECT DISTINCT * FROM customers),
act AS (
  SELECT customer_id, count(*) AS total_txns, count(*) FILTER (WHERE is_flagged) AS flagged_txns,
         CAST(sum(amount_cad) AS DECIMAL(38, 2)) AS amt,
         count(*) FILTER (WHERE counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria')) AS hrc_txn_count
  FROM txns GROUP BY customer_id
),
esc AS (SELECT customer_id, count(*) AS escalations FROM alerts WHERE status = 'Escalated to FINTRAC' GROUP BY customer_id),
f AS (
  SELECT cu.*, coalesce(act.total_txns, 0) AS total_txns, coalesce(act.flagged_txns, 0) AS flagged_txns,
         coalesce(act.amt, CAST(0 AS DECIMAL(38, 2))) AS total_amount, coalesce(act.hrc_txn_count, 0) AS hrc_txn_count,
         coalesce(esc.escalations, 0) AS escalations
  FROM cu LEFT JOIN act USING (customer_id) LEFT JOIN esc USING (customer_id)
),
p AS (
  SELECT *,
         CASE risk_rating WHEN 'Low' THEN 10 WHEN 'Medium' THEN 40 WHEN 'High' THEN 70 ELSE 10 END AS base,
         CASE WHEN is_pep THEN 20 ELSE 0 END AS pep,
         least(15, 3 * hrc_txn_count) AS jur,
         least(20, 10 * escalations) AS esc_pts,
         greatest(total_txns, 1) AS den,
         30 * least(flagged_txns, greatest(total_txns, 1)) AS bnum
  FROM f
),
s AS (SELECT *, (base + pep + jur + esc_pts) * den + bnum AS num FROM p)
SELECT customer_id,
       CASE WHEN num >= 100 * den THEN 100.0 ELSE CAST((CAST(num AS HUGEINT) * 20 + den) // (2 * den) AS DOUBLE) / 10 END
         AS composite_risk_score,
       CASE WHEN num >= 75 * den THEN 'Critical' WHEN num >= 50 * den THEN 'High' WHEN num >= 25 * den THEN 'Medium'
            ELSE 'Low' END AS risk_tier,
       flagged_txns, escalations,
       struct_pack(base := CAST(base AS DOUBLE), pep := CAST(pep AS DOUBLE),
                   behaviour := CAST((CAST(bnum AS HUGEINT) * 20 + den) // (2 * den) AS DOUBLE) / 10,
                   jurisdiction := CAST(jur AS DOUBLE), escalations := CAST(esc_pts AS DOUBLE)) AS score_breakdown
FROM s
ORDER BY composite_risk_score DESC, customer_id
