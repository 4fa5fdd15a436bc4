-- Nodes whose saved throttle state disagrees with the store's latest reading.
WITH s AS (SELECT node, max(created_at) AS store_last FROM readings GROUP BY node)
SELECT coalesce(t.node, s.node) AS node, t.last_accepted_at, s.store_last,
       CASE WHEN s.store_last IS NULL THEN 'state_only' WHEN t.last_accepted_at IS NULL THEN 'store_only'
            WHEN t.last_accepted_at > s.store_last THEN 'state_ahead' ELSE 'state_behind' END AS kind
FROM node_state t FULL JOIN s ON t.node = s.node
WHERE t.last_accepted_at IS DISTINCT FROM s.store_last
