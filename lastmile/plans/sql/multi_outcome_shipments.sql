-- Per hub: rows counted in two or more scorecard outcomes on one day.
WITH r AS (
    SELECT hub, shipment_id,
           (CASE WHEN status = 'Delivered' AND CAST(delivered_at AS DATE) = DATE '$day' THEN 1 ELSE 0 END
          + CASE WHEN CAST(unable_at AS DATE) = DATE '$day' THEN 1 ELSE 0 END
          + CASE WHEN CAST(returned_at AS DATE) = DATE '$day' THEN 1 ELSE 0 END
          + CASE WHEN status = 'Out-For-Delivery' AND CAST(latest_ofd_at AS DATE) = DATE '$day' THEN 1 ELSE 0 END) AS n
    FROM shipments WHERE hub IS NOT NULL
)
SELECT hub, count(*)::BIGINT AS rows, count(DISTINCT shipment_id)::BIGINT AS shipments, sum(n - 1)::BIGINT AS extra_counts
FROM r WHERE n >= 2 GROUP BY hub
