-- Samples rounded half away from zero to stored precision; unusable values dropped.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id), q AS (
    SELECT *, CASE WHEN (pressure IS NOT NULL AND NOT isnan(pressure) AND NOT isinf(pressure)) THEN TRY_CAST(round(pressure) AS BIGINT) END AS hpa,
              CASE WHEN (humidity IS NOT NULL AND NOT isnan(humidity) AND NOT isinf(humidity)) THEN TRY_CAST(round(humidity) AS BIGINT) END AS hum,
              CASE WHEN (temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)) THEN TRY_CAST(round(temperature) AS BIGINT) END AS temp,
              CASE WHEN (static_iaq IS NOT NULL AND NOT isnan(static_iaq) AND NOT isinf(static_iaq)) THEN TRY_CAST(round(TRY_CAST(static_iaq AS DECIMAL(38,10)), 1) AS DECIMAL(10,1)) END AS iaq,
              CASE WHEN (co2_equivalent IS NOT NULL AND NOT isnan(co2_equivalent) AND NOT isinf(co2_equivalent)) THEN TRY_CAST(round(co2_equivalent) AS BIGINT) END AS eco2,
              CASE WHEN (breath_voc IS NOT NULL AND NOT isnan(breath_voc) AND NOT isinf(breath_voc)) THEN TRY_CAST(round(TRY_CAST(breath_voc AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS voc
    FROM s
), qk AS (
    SELECT * FROM q WHERE hpa IS NOT NULL AND hum IS NOT NULL AND temp IS NOT NULL AND iaq IS NOT NULL
                          AND eco2 IS NOT NULL AND voc IS NOT NULL
)
SELECT sample_id, sampled_at, node, hpa, hum, temp, iaq, eco2, voc FROM qk
