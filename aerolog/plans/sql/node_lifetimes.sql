-- Per node: first and last reading, rows and Europe/Paris days with data.
SELECT node, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS nb,
       count(DISTINCT CAST(timezone('Europe/Paris', created_at) AS DATE)) AS days
FROM readings GROUP BY node
