SELECT 'status' AS dimension, status AS value, count(*) AS count FROM alerts WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'flag_reason', flag_reason, count(*) FROM alerts WHERE flag_reason IS NOT NULL GROUP BY flag_reason
UNION ALL
SELECT 'assigned_to', assigned_to, count(*) FROM alerts WHERE assigned_to IS NOT NULL GROUP BY assigned_to
