-- Each reading with the registry label and floor; unknown nodes: id text on floor 3.
SELECT r.id, r.node, coalesce(n.node_lbl, CAST(r.node AS VARCHAR)) AS node_lbl, CAST(coalesce(n.floor, 3) AS INTEGER) AS floor,
           n.node IS NOT NULL AS known
FROM readings r LEFT JOIN nodes n ON r.node = n.node
