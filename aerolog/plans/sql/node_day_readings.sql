-- Readings of the three nodes with most rows (ties by smaller id) in 2024, Europe/Paris days.
WITH top AS (SELECT node FROM readings GROUP BY node ORDER BY count(*) DESC, node LIMIT 3)
SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings
WHERE node IN (SELECT node FROM top) AND created_at >= timezone('Europe/Paris', TIMESTAMP '2024-01-01 00:00:00') AND created_at < timezone('Europe/Paris', TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 1 DAY)
