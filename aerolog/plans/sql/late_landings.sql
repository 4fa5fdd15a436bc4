-- Requests that landed more than an hour after arrival, with the delay in whole seconds.
SELECT DISTINCT request_id, received_at, landed_at, (epoch_us(landed_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM requests WHERE epoch_us(landed_at) - epoch_us(received_at) > 3600000000
