-- Each retired id's final replacement and hop count; a chain that revisits an id ends in a cycle:
-- final_node null and hops the length of that cycle.
WITH RECURSIVE walk(start, cur, hops, path) AS (
    SELECT old_node, new_node, 1, [old_node] FROM remap
    UNION ALL
    SELECT w.start, r.new_node, w.hops + 1, list_append(w.path, w.cur)
    FROM walk w JOIN remap r ON r.old_node = w.cur
    WHERE NOT list_contains(w.path, w.cur)
), ends AS (
    SELECT start, cur, hops, path,
           cur NOT IN (SELECT old_node FROM remap) AS terminal,
           list_contains(path, cur) AS revisit
    FROM walk
)
SELECT start AS old_node,
       CASE WHEN terminal THEN cur END AS final_node,
       CAST(CASE WHEN terminal THEN hops ELSE hops - list_position(path, cur) + 1 END AS INTEGER) AS hops
FROM ends WHERE terminal OR revisit
