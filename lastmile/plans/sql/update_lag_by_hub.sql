-- Per hub: distinct updates, those over an hour late, and the largest lag in seconds.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM shipment_updates) WHERE rn = 1
)
SELECT hub, count(*)::BIGINT AS updates,
       count(*) FILTER (WHERE epoch_us(received_at - updated_at) > 3600000000)::BIGINT AS late_updates,
       max(epoch_us(received_at - updated_at)::DOUBLE / 1000000) AS max_lag_seconds
FROM d WHERE hub IS NOT NULL GROUP BY hub
