-- Per node: runs of readings with an air-quality index of 200 or more, at most 600 s apart and
-- without a cleaner reading between them. The highest id of a second counts.
WITH latest AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY node, created_at ORDER BY id DESC) = 1
), input AS (
    SELECT *, lag(created_at) OVER w AS prev_at, lag(iaq) OVER w AS prev_iaq
    FROM latest WHERE iaq IS NOT NULL WINDOW w AS (PARTITION BY node ORDER BY created_at)
), polluted AS (
    SELECT *, count(*) FILTER (prev_at IS NULL OR prev_iaq < 200 OR epoch(created_at) - epoch(prev_at) > 600)
                  OVER (PARTITION BY node ORDER BY created_at) AS spell
    FROM input WHERE iaq >= 200
), spells AS (
    SELECT node, min(created_at) AS spell_start, max(created_at) AS spell_end, count(*) AS nb,
           max(iaq) AS peak_iaq, max(eco2) AS peak_eco2
    FROM polluted GROUP BY node, spell
)
SELECT s.node, spell_start, spell_end, coalesce(n.node_lbl, CAST(s.node AS VARCHAR)) AS node_lbl,
       CAST(coalesce(n.floor, 3) AS INTEGER) AS floor, nb, peak_iaq, peak_eco2
FROM spells s LEFT JOIN nodes n ON s.node = n.node
