-- Readings with replaced devices moved to their replacement, one hop.
SELECT r.id, r.node AS original_node, coalesce(m.new_node, r.node) AS node, r.created_at
FROM readings r LEFT JOIN remap m ON r.node = m.old_node
