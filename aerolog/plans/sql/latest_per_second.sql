-- One reading per node and second: the highest id wins.
SELECT id, created_at, node, hpa, hum, temp, iaq, eco2, voc FROM readings
QUALIFY row_number() OVER (PARTITION BY node, created_at ORDER BY id DESC) = 1
