-- Stored readings of a whole batch ingest: validated, throttled, stamped.
-- include _request_checks.sql
, v AS (
    SELECT request_id, node, received_at, (epoch_us(received_at) - (epoch_us(received_at) % 1000000 + 1000000) % 1000000) // 1000000 AS t,
           v_hpa, v_hum, v_temp, v_iaq, v_eco2, v_voc
    FROM classified WHERE outcome = 'valid'
), c AS (
    SELECT node, t, min(request_id) AS request_id FROM v GROUP BY node, t
), k(node, t) AS (
    SELECT node, min(t) FROM c GROUP BY node
    UNION ALL
    SELECT c.node, min(c.t) FROM k JOIN c ON c.node = k.node AND c.t >= k.t + 60 GROUP BY c.node
), kept AS (
    SELECT c.request_id, c.node, c.t FROM k JOIN c ON c.node = k.node AND c.t = k.t
)
SELECT kept.request_id AS id, to_timestamp(kept.t) AS created_at, kept.node,
       v.v_hpa AS hpa, v.v_hum AS hum, v.v_temp AS temp, v.v_iaq AS iaq, v.v_eco2 AS eco2, v.v_voc AS voc,
       CAST(timezone('Europe/Paris', to_timestamp(kept.t)) AS DATE) AS local_date
FROM kept JOIN v ON kept.request_id = v.request_id
