-- Per node: each agent string that identified it, with count and first/last arrival.
-- include _request_checks.sql
SELECT node, user_agent, count(*) AS requests, min(received_at) AS first_at, max(received_at) AS last_at
FROM classified WHERE node IS NOT NULL GROUP BY node, user_agent
