-- Every shipment's state at the start of the report day, by event time; deletes removed.
WITH d AS (SELECT DISTINCT * FROM shipment_updates WHERE updated_at <= TIMESTAMP '$day 00:00:00'),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
        FROM d
    ) WHERE rn = 1
)
SELECT shipment_id, status, hub, driver, vehicle_model, customer, picked_at, first_ofd_at, latest_ofd_at, delivered_at,
       unable_at, returned_at, last_attempted_at, updated_at
FROM w WHERE change_type <> 'delete'
