-- Cash-on-delivery shipments not yet delivered per hub, out for delivery or waiting.
WITH d AS (SELECT DISTINCT shipment_id, hub, status, cod_amount FROM shipments),
g AS (
    SELECT hub, cod_amount,
           CASE WHEN status = 'Out-For-Delivery' THEN 'out_for_delivery'
                WHEN status IN ('Picked', 'At-Hub', 'Returned-To-Hub') THEN 'waiting' END AS status_group
    FROM d WHERE hub IS NOT NULL AND cod_amount > 0
)
SELECT hub, status_group, count(*)::BIGINT AS cod_shipments, sum(cod_amount) AS cod_amount
FROM g WHERE status_group IS NOT NULL GROUP BY hub, status_group
