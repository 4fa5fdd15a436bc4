-- Shared steps of the request checks: one row per request_id with the last
-- form field "data" (raw and form-decoded), the base64-decoded string member
-- "msg" of its JSON object, the node from the agent and the six measures.
WITH RECURSIVE req AS (
    SELECT DISTINCT ON (request_id) * FROM requests ORDER BY request_id
), fields AS (
    SELECT *, list_filter(string_split(body, '&'),
                          lambda p: url_decode(replace(split_part(p, '=', 1), '+', ' ')) = 'data') AS dfields
    FROM req
), raw AS (
    SELECT *, CASE WHEN len(dfields) > 0 THEN
                  CASE WHEN strpos(dfields[-1], '=') > 0 THEN substr(dfields[-1], strpos(dfields[-1], '=') + 1)
                       ELSE '' END END AS data_raw
    FROM fields
), dec AS (
    SELECT *, CASE WHEN regexp_full_match(data_raw, '([^%]|%[0-9A-Fa-f]{2})*')
                   THEN url_decode(replace(data_raw, '+', ' ')) END AS data
    FROM raw
), msg AS (
    SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' AND json_type(data, '$.msg') = 'VARCHAR'
                   THEN json_extract_string(data, '$.msg') END AS b64
    FROM dec
), txt AS (
    SELECT *, CASE WHEN regexp_full_match(b64, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN try(decode(from_base64(b64))) END AS message,
              TRY_CAST(regexp_extract(user_agent, 'SensorNode/([0-9]+)\z', 1) AS BIGINT) AS agent_node
    FROM msg
), grp AS (
    SELECT *, regexp_extract(message,
        '(?s)^(?:|.*?says:)[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*([0-9.]+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*([0-9.]+)[^;]+\z',
        ['f1', 'f2', 'f3', 'f4', 'f5', 'f6']) AS g,
        regexp_matches(message,
        '(?s)^(?:|.*?says:)[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*([0-9.]+)[^;]+;[ \t\n\x0B\f\r]*(\d+)[^;]+;[ \t\n\x0B\f\r]*([0-9.]+)[^;]+\z') AS gram
    FROM txt
), vals AS (
    SELECT *,
        TRY_CAST(g.f1 AS BIGINT) AS v_hpa, TRY_CAST(g.f2 AS BIGINT) AS v_hum, TRY_CAST(g.f3 AS BIGINT) AS v_temp,
        CASE WHEN regexp_full_match(g.f4, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN
            TRY_CAST(round(TRY_CAST(regexp_extract(g.f4, '^([0-9]*(?:\.[0-9]{0,2})?)', 1) AS DECIMAL(38,2)), 1) AS DECIMAL(10,1)) END AS v_iaq,
        TRY_CAST(g.f5 AS BIGINT) AS v_eco2,
        CASE WHEN regexp_full_match(g.f6, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN
            TRY_CAST(round(TRY_CAST(regexp_extract(g.f6, '^([0-9]*(?:\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END AS v_voc
    FROM grp
), checked AS (
    SELECT *, coalesce(gram AND v_hpa IS NOT NULL AND v_hum IS NOT NULL AND v_temp IS NOT NULL
                       AND v_iaq IS NOT NULL AND v_eco2 IS NOT NULL AND v_voc IS NOT NULL, false) AS matched,
              CASE WHEN user_agent IS NOT NULL AND user_agent NOT IN ('', '0') THEN agent_node END AS node
    FROM vals
), classified AS (
    SELECT *,
        CASE WHEN body IS NULL OR body = '' THEN 'no_form'
             WHEN data_raw IS NULL OR coalesce(data, data_raw) IN ('', '0') THEN 'missing_data'
             WHEN coalesce(trim(data, E' \t\n\r') = 'false', false) THEN 'json_false'
             WHEN user_agent IS NULL OR user_agent IN ('', '0') THEN 'missing_agent'
             WHEN node IS NULL THEN 'bad_agent'
             WHEN NOT matched THEN 'bad_reading'
             ELSE 'valid' END AS outcome
    FROM checked
)
