-- Sessions of each node split at silences over 600 s; nb counts every row.
WITH s AS (SELECT node, created_at, count(*) AS c FROM readings GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR epoch(created_at) - epoch(lag(created_at) OVER w) > 600
                     THEN 1 ELSE 0 END AS new_session
      FROM s WINDOW w AS (PARTITION BY node ORDER BY created_at)),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY node ORDER BY created_at) AS k FROM f)
SELECT node, min(created_at) AS session_start, max(created_at) AS session_end, sum(c) AS nb
FROM g GROUP BY node, k
