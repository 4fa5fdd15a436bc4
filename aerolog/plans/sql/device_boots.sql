-- Per boot: samples, span, calibration time, first fault time and warnings.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id)
SELECT node, boot_id, count(*) AS samples, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       min(sampled_at) FILTER (WHERE iaq_accuracy > 0) AS calibrated_at,
       min(sampled_at) FILTER (WHERE library_status < 0 OR sensor_status < 0) AS fault_at,
       count(*) FILTER (WHERE (library_status > 0 OR sensor_status > 0) AND NOT (library_status < 0 OR sensor_status < 0)) AS warnings
FROM s GROUP BY node, boot_id
