-- The six measures read from each decoded message, all or nothing.
-- include _request_checks.sql
SELECT request_id, matched,
       CASE WHEN matched THEN v_hpa END AS hpa, CASE WHEN matched THEN v_hum END AS hum,
       CASE WHEN matched THEN v_temp END AS temp, CASE WHEN matched THEN v_iaq END AS iaq,
       CASE WHEN matched THEN v_eco2 END AS eco2, CASE WHEN matched THEN v_voc END AS voc
FROM classified WHERE message IS NOT NULL
