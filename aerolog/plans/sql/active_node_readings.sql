-- Readings of 2024 (Europe/Paris days) whose node appears in that day's overview.
WITH r AS (SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings WHERE created_at >= timezone('Europe/Paris', TIMESTAMP '2024-01-01 00:00:00') AND created_at < timezone('Europe/Paris', TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 1 DAY))
SELECT * FROM r WHERE (local_date, node) IN (SELECT (local_date, node) FROM r)
