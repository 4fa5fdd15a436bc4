-- Whether the agent names a node, and which, per request.
-- include _request_checks.sql
SELECT request_id, node IS NOT NULL AS agent_ok, node FROM classified
