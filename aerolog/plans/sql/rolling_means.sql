-- Per reading: trailing 15-minute (t - 900 s, t] means of iaq x 10 and eco2 over the node's readings.
SELECT a.id, a.node, a.created_at, count(*) AS n,
       sum(CAST(b.iaq * 10 AS BIGINT)) / count(b.iaq) AS iaq_15m,
       sum(b.eco2) / count(b.eco2) AS eco2_15m
FROM readings a JOIN readings b
  ON a.node = b.node AND b.created_at <= a.created_at AND b.created_at > a.created_at - INTERVAL 900 SECOND
GROUP BY a.id, a.node, a.created_at
