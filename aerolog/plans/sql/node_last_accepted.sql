-- Each node's latest stored time and row count.
SELECT node, max(created_at) AS last_accepted_at, count(*) AS nb FROM readings GROUP BY node
