-- Request ids held more than once, and whether all copies are equal (null equals null).
SELECT request_id, count(*) AS copies, count(DISTINCT (received_at, landed_at, user_agent, body)) = 1 AS identical
FROM requests GROUP BY request_id HAVING count(*) >= 2
