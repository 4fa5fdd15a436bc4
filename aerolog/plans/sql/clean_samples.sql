-- Raw samples to stored readings: fault cut-off, calibration gate, quantization, throttle.
WITH RECURSIVE s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id), f AS (
    SELECT node, boot_id, min((sampled_at, sample_id)) AS fault FROM s
    WHERE library_status < 0 OR sensor_status < 0 GROUP BY node, boot_id
), kept AS (
    SELECT s.* FROM s LEFT JOIN f ON s.node = f.node AND s.boot_id = f.boot_id
    WHERE f.fault IS NULL OR (s.sampled_at, s.sample_id) < f.fault
), cal AS (SELECT * FROM kept WHERE iaq_accuracy <> 0), q AS (
    SELECT *, CASE WHEN (pressure IS NOT NULL AND NOT isnan(pressure) AND NOT isinf(pressure)) THEN TRY_CAST(round(pressure) AS BIGINT) END AS hpa,
              CASE WHEN (humidity IS NOT NULL AND NOT isnan(humidity) AND NOT isinf(humidity)) THEN TRY_CAST(round(humidity) AS BIGINT) END AS hum,
              CASE WHEN (temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)) THEN TRY_CAST(round(temperature) AS BIGINT) END AS temp,
              CASE WHEN (static_iaq IS NOT NULL AND NOT isnan(static_iaq) AND NOT isinf(static_iaq)) THEN TRY_CAST(round(TRY_CAST(static_iaq AS DECIMAL(38,10)), 1) AS DECIMAL(10,1)) END AS iaq,
              CASE WHEN (co2_equivalent IS NOT NULL AND NOT isnan(co2_equivalent) AND NOT isinf(co2_equivalent)) THEN TRY_CAST(round(co2_equivalent) AS BIGINT) END AS eco2,
              CASE WHEN (breath_voc IS NOT NULL AND NOT isnan(breath_voc) AND NOT isinf(breath_voc)) THEN TRY_CAST(round(TRY_CAST(breath_voc AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS voc
    FROM cal
), qk AS (
    SELECT * FROM q WHERE hpa IS NOT NULL AND hum IS NOT NULL AND temp IS NOT NULL AND iaq IS NOT NULL
                          AND eco2 IS NOT NULL AND voc IS NOT NULL
), v AS (
    SELECT sample_id AS request_id, node, (epoch_us(sampled_at) - (epoch_us(sampled_at) % 1000000 + 1000000) % 1000000) // 1000000 AS t,
           hpa AS v_hpa, hum AS v_hum, temp AS v_temp, iaq AS v_iaq, eco2 AS v_eco2, voc AS v_voc
    FROM qk
), c AS (
    SELECT node, t, min(request_id) AS request_id FROM v GROUP BY node, t
), k(node, t) AS (
    SELECT node, min(t) FROM c GROUP BY node
    UNION ALL
    SELECT c.node, min(c.t) FROM k JOIN c ON c.node = k.node AND c.t >= k.t + 60 GROUP BY c.node
), kept_rows AS (
    SELECT c.request_id, c.node, c.t FROM k JOIN c ON c.node = k.node AND c.t = k.t
)
SELECT kept_rows.request_id AS id, to_timestamp(kept_rows.t) AS created_at, kept_rows.node,
       v.v_hpa AS hpa, v.v_hum AS hum, v.v_temp AS temp, v.v_iaq AS iaq, v.v_eco2 AS eco2, v.v_voc AS voc,
       CAST(timezone('Europe/Paris', to_timestamp(kept_rows.t)) AS DATE) AS local_date
FROM kept_rows JOIN v ON kept_rows.request_id = v.request_id
