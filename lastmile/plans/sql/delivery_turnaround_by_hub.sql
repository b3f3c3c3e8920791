-- Pickup-to-delivery hours of distinct delivered rows per hub: mean, median and 90th percentile.
WITH d AS (
    SELECT DISTINCT * FROM shipments
),
h AS (
    SELECT hub, epoch_us(delivered_at - picked_at)::DOUBLE / 3600000000 AS hours FROM d
    WHERE status = 'Delivered' AND hub IS NOT NULL AND picked_at IS NOT NULL AND delivered_at IS NOT NULL
      AND delivered_at >= picked_at
)
SELECT hub, count(*)::BIGINT AS shipments, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY hub
