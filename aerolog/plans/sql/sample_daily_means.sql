-- Per Europe/Paris day and node: means of raw measures over usable, finite samples.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id), f AS (
    SELECT node, boot_id, min((sampled_at, sample_id)) AS fault FROM s
    WHERE library_status < 0 OR sensor_status < 0 GROUP BY node, boot_id
), kept AS (
    SELECT s.* FROM s LEFT JOIN f ON s.node = f.node AND s.boot_id = f.boot_id
    WHERE f.fault IS NULL OR (s.sampled_at, s.sample_id) < f.fault
)
SELECT CAST(timezone('Europe/Paris', sampled_at) AS DATE) AS local_date, node, count(*) AS n,
       avg(pressure) FILTER (WHERE (pressure IS NOT NULL AND NOT isnan(pressure) AND NOT isinf(pressure))) AS pressure, avg(humidity) FILTER (WHERE (humidity IS NOT NULL AND NOT isnan(humidity) AND NOT isinf(humidity))) AS humidity,
       avg(temperature) FILTER (WHERE (temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature))) AS temperature, avg(static_iaq) FILTER (WHERE (static_iaq IS NOT NULL AND NOT isnan(static_iaq) AND NOT isinf(static_iaq))) AS static_iaq,
       avg(co2_equivalent) FILTER (WHERE (co2_equivalent IS NOT NULL AND NOT isnan(co2_equivalent) AND NOT isinf(co2_equivalent))) AS co2_equivalent, avg(breath_voc) FILTER (WHERE (breath_voc IS NOT NULL AND NOT isnan(breath_voc) AND NOT isinf(breath_voc))) AS breath_voc
FROM kept WHERE iaq_accuracy > 0 GROUP BY ALL
