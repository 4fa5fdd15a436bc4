-- For each Europe/Paris day with data: registered nodes without readings, and when last heard.
WITH r AS (SELECT node, created_at, CAST(timezone('Europe/Paris', created_at) AS DATE) AS local_date FROM readings),
days AS (SELECT DISTINCT local_date FROM r),
nd AS (SELECT DISTINCT node, local_date FROM r)
SELECT d.local_date, n.node, n.node_lbl,
       (SELECT max(created_at) FROM r WHERE r.node = n.node
           AND r.created_at < timezone('Europe/Paris', CAST(d.local_date AS TIMESTAMP))) AS last_seen
FROM days d, nodes n
WHERE NOT EXISTS (SELECT 1 FROM nd WHERE nd.node = n.node AND nd.local_date = d.local_date)
