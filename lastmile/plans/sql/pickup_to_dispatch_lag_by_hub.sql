-- Hours from pickup to first dispatch per hub: mean, median and 90th percentile.
WITH d AS (SELECT DISTINCT shipment_id, hub, picked_at, first_ofd_at FROM shipments),
h AS (
    SELECT hub, epoch_us(first_ofd_at - picked_at)::DOUBLE / 3600000000 AS hours FROM d
    WHERE hub IS NOT NULL AND picked_at IS NOT NULL AND first_ofd_at IS NOT NULL AND first_ofd_at >= picked_at
)
SELECT hub, count(*)::BIGINT AS shipments, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY hub
