-- Per Europe/Paris day and node: lowest and highest value of each measure.
SELECT CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date, node,
       min(hpa) AS min_hpa, max(hpa) AS max_hpa, min(hum) AS min_hum, max(hum) AS max_hum,
       min(temp) AS min_temp, max(temp) AS max_temp, min(iaq) AS min_iaq, max(iaq) AS max_iaq,
       min(eco2) AS min_eco2, max(eco2) AS max_eco2, min(voc) AS min_voc, max(voc) AS max_voc
FROM readings GROUP BY ALL
