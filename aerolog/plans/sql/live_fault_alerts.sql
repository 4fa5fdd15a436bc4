-- Every library or sensor error event.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id), ev AS (
    SELECT sample_id, 'library' AS source, sampled_at, node, boot_id, library_status AS code FROM s WHERE library_status <> 0
    UNION ALL
    SELECT sample_id, 'sensor', sampled_at, node, boot_id, sensor_status FROM s WHERE sensor_status <> 0 AND library_status >= 0
)
SELECT sample_id, source, sampled_at, node, boot_id, code FROM ev WHERE code < 0
