-- Readings that only one of two ingests stores: without and with the requests that landed over an hour late.
-- include _request_checks.sql
, v AS (
    SELECT request_id, node, (epoch_us(received_at) - (epoch_us(received_at) % 1000000 + 1000000) % 1000000) // 1000000 AS t,
           epoch_us(landed_at) - epoch_us(received_at) > 3600000000 AS late, v_hpa, v_hum, v_temp, v_iaq, v_eco2, v_voc
    FROM classified WHERE outcome = 'valid'
), c AS (
    SELECT 'removed' AS change, node, t, min(request_id) AS request_id FROM v WHERE NOT late GROUP BY node, t
    UNION ALL
    SELECT 'added', node, t, min(request_id) FROM v GROUP BY node, t
), k(change, node, t) AS (
    SELECT change, node, min(t) FROM c GROUP BY change, node
    UNION ALL
    SELECT c.change, c.node, min(c.t) FROM k JOIN c ON c.change = k.change AND c.node = k.node AND c.t >= k.t + 60 GROUP BY c.change, c.node
), kept AS (
    SELECT c.request_id, min(c.change) AS change FROM k JOIN c USING (change, node, t) GROUP BY c.request_id HAVING count(*) = 1
)
SELECT request_id AS id, change, to_timestamp(t) AS created_at, node,
       v_hpa AS hpa, v_hum AS hum, v_temp AS temp, v_iaq AS iaq, v_eco2 AS eco2, v_voc AS voc,
       CAST(timezone('Europe/Paris', to_timestamp(t)) AS DATE) AS local_date
FROM kept JOIN v USING (request_id)
