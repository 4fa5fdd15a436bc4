-- Nodes with readings missing from the registry; retired when listed as an old_node.
SELECT r.node, count(*) AS nb, min(created_at) AS first_at, max(created_at) AS last_at,
       any_value(m.new_node) IS NOT NULL AS retired, any_value(m.new_node) AS replaced_by
FROM readings r LEFT JOIN remap m ON r.node = m.old_node
WHERE r.node NOT IN (SELECT node FROM nodes)
GROUP BY r.node
