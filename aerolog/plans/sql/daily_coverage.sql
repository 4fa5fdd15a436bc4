-- Per Europe/Paris day and node: distinct stored seconds against the day's length in minutes.
WITH d AS (
    SELECT CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date, node, count(DISTINCT created_at) AS seconds FROM readings GROUP BY ALL
)
SELECT local_date, node, seconds,
       CAST((epoch(timezone('Europe/Paris', CAST(local_date + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Paris', CAST(local_date AS TIMESTAMP)))) / 60 AS INTEGER) AS day_minutes,
       seconds / ((epoch(timezone('Europe/Paris', CAST(local_date + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Paris', CAST(local_date AS TIMESTAMP)))) / 60) AS coverage
FROM d
