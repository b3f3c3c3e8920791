-- Per hub and date over the whole change stream: distinct shipments dispatched, delivered and failed.
WITH facts AS (
    SELECT hub, CAST(first_ofd_at AS DATE) AS d, 'dispatched' AS k, shipment_id FROM shipment_updates WHERE first_ofd_at IS NOT NULL
    UNION
    SELECT hub, CAST(delivered_at AS DATE), 'delivered', shipment_id FROM shipment_updates WHERE status = 'Delivered' AND delivered_at IS NOT NULL
    UNION
    SELECT hub, CAST(unable_at AS DATE), 'unable', shipment_id FROM shipment_updates WHERE unable_at IS NOT NULL
)
SELECT hub, d AS activity_date,
       count(*) FILTER (WHERE k = 'dispatched')::BIGINT AS dispatched,
       count(*) FILTER (WHERE k = 'delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE k = 'unable')::BIGINT AS unable
FROM facts WHERE hub IS NOT NULL GROUP BY hub, d
