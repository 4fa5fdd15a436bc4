-- Node-seconds with two or more readings: ids, winner and whether the values differ.
SELECT node, created_at, count(*) AS rows, list_sort(list(id)) AS ids, max(id) AS winner,
       count(DISTINCT (hpa, hum, temp, iaq, eco2, voc)) > 1 AS differ
FROM readings GROUP BY node, created_at HAVING count(*) >= 2
