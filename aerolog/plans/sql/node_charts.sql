-- Per node-day: room chart title, time labels and six integer arrays in time order.
WITH w AS (
    SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings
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
