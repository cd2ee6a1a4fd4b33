SELECT * FROM alerts WHERE {where} ORDER BY alert_id LIMIT {size} OFFSET {offset}
