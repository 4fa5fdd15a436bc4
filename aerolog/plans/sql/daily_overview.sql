-- Per Europe/Paris civil day and node: count, first and last time, exact means
-- of the display measures rounded half away from zero to 2 places, registry
-- label (unknown nodes: id text on floor 3) and position in report order.
WITH r AS (
    SELECT *, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date
    FROM readings
), agg AS (
    SELECT local_date, node, count(*) AS nb, min(created_at) AS earliest, max(created_at) AS latest,
           sum(hpa // 100) AS s_hpa, count(hpa) AS n_hpa,
           sum(hum) AS s_hum, count(hum) AS n_hum,
           sum(temp) AS s_temp, count(temp) AS n_temp,
           sum(CAST(iaq * 10 AS BIGINT)) AS s_iaq, count(iaq) AS n_iaq,
           sum(eco2) AS s_eco2, count(eco2) AS n_eco2,
           sum(CAST(voc * 100 AS BIGINT)) AS s_voc, count(voc) AS n_voc
    FROM r GROUP BY local_date, node
), lab AS (
    SELECT agg.*, coalesce(n.node_lbl, CAST(agg.node AS VARCHAR)) AS node_lbl,
           CAST(coalesce(n.floor, 3) AS INTEGER) AS floor, n.node IS NOT NULL AS known
    FROM agg LEFT JOIN nodes n ON agg.node = n.node
)
SELECT local_date, node, node_lbl, floor, known, nb, earliest, latest,
       CAST(row_number() OVER (PARTITION BY local_date ORDER BY floor, known,
            CASE WHEN NOT known THEN node END NULLS LAST, node_lbl, node) AS INTEGER) AS position,
       CASE WHEN n_hpa > 0 THEN sign(s_hpa) * ((200 * abs(CAST(s_hpa AS HUGEINT)) + n_hpa) // (2 * n_hpa)) / 100.0 END AS avg_hpa,
       CASE WHEN n_hum > 0 THEN sign(s_hum) * ((200 * abs(CAST(s_hum AS HUGEINT)) + n_hum) // (2 * n_hum)) / 100.0 END AS avg_hum,
       CASE WHEN n_temp > 0 THEN sign(s_temp) * ((200 * abs(CAST(s_temp AS HUGEINT)) + n_temp) // (2 * n_temp)) / 100.0 END AS avg_temp,
       CASE WHEN n_iaq > 0 THEN sign(s_iaq) * ((200 * abs(CAST(s_iaq AS HUGEINT)) + n_iaq) // (2 * n_iaq)) / 100.0 END AS avg_iaq,
       CASE WHEN n_eco2 > 0 THEN sign(s_eco2) * ((200 * abs(CAST(s_eco2 AS HUGEINT)) + n_eco2) // (2 * n_eco2)) / 100.0 END AS avg_eco2,
       CASE WHEN n_voc > 0 THEN sign(s_voc) * ((200 * abs(CAST(s_voc AS HUGEINT)) + n_voc) // (2 * n_voc)) / 100.0 END AS avg_voc
FROM lab
