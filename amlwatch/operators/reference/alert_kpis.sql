SELECT count(*) AS total_alerts,
       CAST((CAST(count(*) FILTER (WHERE status = 'Escalated to FINTRAC') AS HUGEINT) * 2000 + greatest(count(*), 1))
            // (2 * greatest(count(*), 1)) AS DOUBLE) / 10 AS escalation_rate_pct,
       CASE WHEN count(amount_cad) > 0 THEN CAST(sign(sum(amount_cad)) * ((CAST(abs(sum(amount_cad)) * 100 AS HUGEINT) * 2 + count(amount_cad)) // (2 * count(amount_cad))) AS DOUBLE) / 100 END AS avg_alert_amount_cad,
       count(*) FILTER (WHERE amount_cad > 10000) AS high_value_alerts
FROM alerts
