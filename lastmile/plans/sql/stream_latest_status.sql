-- Each shipment's latest state from the whole change stream; deleted shipments absent.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
        FROM shipment_updates
    ) WHERE rn = 1
)
SELECT shipment_id, status, hub, driver, vehicle_model, customer, picked_at, first_ofd_at, latest_ofd_at, delivered_at,
       unable_at, returned_at, last_attempted_at, updated_at
FROM w WHERE change_type <> 'delete'
