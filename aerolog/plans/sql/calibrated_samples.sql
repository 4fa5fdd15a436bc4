-- Samples taken with a calibrated sensor.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id)
SELECT sample_id, sampled_at, node, boot_id, iaq_accuracy FROM s WHERE iaq_accuracy <> 0
