-- Registered nodes silent for 24 hours before the newest reading of the store.
WITH now AS (SELECT max(created_at) AS t FROM readings),
last AS (SELECT node, max(created_at) AS last_at FROM readings GROUP BY node)
SELECT n.node, n.node_lbl, l.last_at, (epoch_us((SELECT t FROM now)) - epoch_us(l.last_at)) / 3600000000.0 AS silent_hours
FROM nodes n LEFT JOIN last l ON n.node = l.node
WHERE l.last_at IS NULL OR l.last_at < (SELECT t FROM now) - INTERVAL 24 HOUR
