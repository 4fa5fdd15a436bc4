-- Each landed request once.
SELECT DISTINCT ON (request_id) request_id, received_at, landed_at, user_agent, body FROM requests ORDER BY request_id
