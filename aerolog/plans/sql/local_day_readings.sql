-- Readings of Europe/Paris days 2024-10-26 to 2024-10-28, with local_date.
SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings WHERE created_at >= timezone('Europe/Paris', TIMESTAMP '2024-10-26 00:00:00') AND created_at < timezone('Europe/Paris', TIMESTAMP '2024-10-28 00:00:00' + INTERVAL 1 DAY)
