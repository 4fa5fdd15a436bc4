-- Per node and Europe/Paris day: change of rounded mean temp and iaq since its previous day with data.
WITH a AS (
    SELECT CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date, node, sum(temp) AS s_t, count(temp) AS n_t,
           sum(CAST(iaq * 10 AS BIGINT)) AS s_i, count(iaq) AS n_i
    FROM readings GROUP BY ALL
), c AS (
    SELECT local_date, node,
           CASE WHEN n_t > 0 THEN sign(s_t) * ((200 * abs(CAST(s_t AS HUGEINT)) + n_t) // (2 * n_t)) END AS ct,
           CASE WHEN n_i > 0 THEN sign(s_i) * ((200 * abs(CAST(s_i AS HUGEINT)) + n_i) // (2 * n_i)) END AS ci
    FROM a
)
SELECT local_date, node, lag(local_date) OVER w AS prev_date,
       (ct - lag(ct) OVER w) / 100.0 AS d_temp, (ci - lag(ci) OVER w) / 100.0 AS d_iaq
FROM c WINDOW w AS (PARTITION BY node ORDER BY local_date)
