-- Readings under the last id of their device's replacement chain, at most one per minute of each.
WITH RECURSIVE walk(start, cur, path) AS (
    SELECT old_node, new_node, [old_node] FROM remap
    UNION ALL
    SELECT w.start, r.new_node, list_append(w.path, w.cur)
    FROM walk w JOIN remap r ON r.old_node = w.cur WHERE NOT list_contains(w.path, w.cur)
), moves AS (
    SELECT start, cur FROM walk WHERE cur NOT IN (SELECT old_node FROM remap)
), v AS (
    SELECT r.* EXCLUDE (node), coalesce(m.cur, r.node) AS node FROM readings r LEFT JOIN moves m ON m.start = r.node
), c AS (
    SELECT node, created_at, min(id) AS id FROM v GROUP BY node, created_at
), k(node, created_at) AS (
    SELECT node, min(created_at) FROM c GROUP BY node
    UNION ALL
    SELECT c.node, min(c.created_at) FROM k JOIN c ON c.node = k.node AND c.created_at >= k.created_at + INTERVAL 60 SECOND GROUP BY c.node
)
SELECT v.id, v.created_at, v.node, hpa, hum, temp, iaq, eco2, voc, CAST(timezone('Europe/Paris', v.created_at) AS DATE) AS local_date
FROM k JOIN c USING (node, created_at) JOIN v USING (id)
