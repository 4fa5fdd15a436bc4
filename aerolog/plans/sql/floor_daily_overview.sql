-- Per Europe/Paris day and floor (unknown nodes on floor 3): rows, nodes and rounded means.
WITH r AS (
    SELECT r.*, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date, CAST(coalesce(n.floor, 3) AS INTEGER) AS floor
    FROM readings r LEFT JOIN nodes n ON r.node = n.node
), a AS (
    SELECT local_date, floor, count(*) AS nb, count(DISTINCT node) AS nodes, sum(hpa // 100) AS s_hpa, count(hpa) AS n_hpa, sum(hum) AS s_hum, count(hum) AS n_hum,
           sum(temp) AS s_temp, count(temp) AS n_temp, sum(CAST(iaq * 10 AS BIGINT)) AS s_iaq, count(iaq) AS n_iaq,
           sum(eco2) AS s_eco2, count(eco2) AS n_eco2, sum(CAST(voc * 100 AS BIGINT)) AS s_voc, count(voc) AS n_voc
    FROM r GROUP BY ALL
)
SELECT local_date, floor, nb, nodes,
       CASE WHEN n_hpa > 0 THEN sign(s_hpa) * ((200 * abs(CAST(s_hpa AS HUGEINT)) + n_hpa) // (2 * n_hpa)) / 100.0 END AS avg_hpa,
       CASE WHEN n_hum > 0 THEN sign(s_hum) * ((200 * abs(CAST(s_hum AS HUGEINT)) + n_hum) // (2 * n_hum)) / 100.0 END AS avg_hum,
       CASE WHEN n_temp > 0 THEN sign(s_temp) * ((200 * abs(CAST(s_temp AS HUGEINT)) + n_temp) // (2 * n_temp)) / 100.0 END AS avg_temp,
       CASE WHEN n_iaq > 0 THEN sign(s_iaq) * ((200 * abs(CAST(s_iaq AS HUGEINT)) + n_iaq) // (2 * n_iaq)) / 100.0 END AS avg_iaq,
       CASE WHEN n_eco2 > 0 THEN sign(s_eco2) * ((200 * abs(CAST(s_eco2 AS HUGEINT)) + n_eco2) // (2 * n_eco2)) / 100.0 END AS avg_eco2,
       CASE WHEN n_voc > 0 THEN sign(s_voc) * ((200 * abs(CAST(s_voc AS HUGEINT)) + n_voc) // (2 * n_voc)) / 100.0 END AS avg_voc
FROM a
