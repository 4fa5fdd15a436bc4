-- The data form field and its decoded message text, per request.
-- include _request_checks.sql
SELECT request_id, data, message FROM classified
