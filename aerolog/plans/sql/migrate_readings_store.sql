-- The store dump, unchanged, plus its Europe/Paris local_date.
SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings
