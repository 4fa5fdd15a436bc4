-- The report of Europe/Paris day 2024-10-27 (25 hours): the overview chart, then one room chart per
-- node with its overview position.
WITH day_readings AS (
    SELECT * FROM readings WHERE created_at >= timezone('Europe/Paris', TIMESTAMP '2024-10-27 00:00:00') AND created_at < timezone('Europe/Paris', TIMESTAMP '2024-10-27 00:00:00' + INTERVAL 1 DAY)
), ov AS (
WITH r AS (
    SELECT *, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date
    FROM day_readings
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
), oc AS (
WITH r AS (
    SELECT *, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date
    FROM day_readings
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
), o AS (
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
)
SELECT local_date,
       format('Overview on {} between {} and {}', strftime(timezone('Europe/Paris', min(earliest)), '%Y-%m-%d'),
              strftime(timezone('Europe/Paris', min(earliest)), '%H:%M:%S'),
              strftime(timezone('Europe/Paris', max(latest)), '%H:%M:%S')) AS title,
       list(node_lbl || '@F' || floor || ' (' || nb || ')' ORDER BY position) AS labels,
       list(CAST(trunc(avg_iaq) AS BIGINT) ORDER BY position) AS iaq, list(CAST(trunc(avg_eco2) AS BIGINT) ORDER BY position) AS eco2,
       list(CAST(trunc(avg_voc) AS BIGINT) ORDER BY position) AS voc, list(CAST(trunc(avg_hpa) AS BIGINT) ORDER BY position) AS hpa,
       list(CAST(trunc(avg_temp) AS BIGINT) ORDER BY position) AS temp, list(CAST(trunc(avg_hum) AS BIGINT) ORDER BY position) AS hum
FROM o GROUP BY local_date
), nc AS (
WITH w AS (
    SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM day_readings
    QUALIFY row_number() OVER (PARTITION BY node, created_at ORDER BY id DESC) = 1
), s AS (
SELECT w.node, w.created_at, w.id, w.local_date, strftime(timezone('Europe/Paris', w.created_at), '%H:%M:%S') AS label,
       coalesce(n.node_lbl, CAST(w.node AS VARCHAR)) AS node_lbl, CAST(coalesce(n.floor, 3) AS INTEGER) AS floor,
           n.node IS NOT NULL AS known,
       CAST(row_number() OVER (PARTITION BY w.local_date, w.node ORDER BY w.created_at) AS INTEGER) AS position,
       w.hpa // 100 - 920 AS hpa, w.hum, w.temp, CAST(w.iaq * 10 AS BIGINT) AS iaq, w.eco2, CAST(w.voc * 100 AS BIGINT) AS voc
FROM w LEFT JOIN nodes n ON w.node = n.node
)
SELECT local_date, node,
       format('Room "{}" on {} between {} and {}', any_value(node_lbl), strftime(local_date, '%Y-%m-%d'),
              arg_min(label, position), arg_max(label, position)) AS title,
       list(label ORDER BY position) AS labels, list(iaq ORDER BY position) AS iaq, list(eco2 ORDER BY position) AS eco2,
       list(voc ORDER BY position) AS voc, list(hpa ORDER BY position) AS hpa, list(temp ORDER BY position) AS temp,
       list(hum ORDER BY position) AS hum
FROM s GROUP BY local_date, node
)
SELECT 'overview' AS kind, local_date, CAST(NULL AS BIGINT) AS node, 0 AS position, title, labels,
       iaq, eco2, voc, hpa, temp, hum
FROM oc
UNION ALL
SELECT 'node', nc.local_date, nc.node, ov.position, nc.title, nc.labels, nc.iaq, nc.eco2, nc.voc, nc.hpa, nc.temp, nc.hum
FROM nc JOIN ov ON nc.local_date = ov.local_date AND nc.node = ov.node
