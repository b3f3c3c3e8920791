WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY received_at DESC, update_id DESC) AS place
  FROM shipment_updates
), counting AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at) AS valid_to
  FROM ranked WHERE place = 1
)
SELECT shipment_id, status, hub, driver, vehicle_model, customer, picked_at, first_ofd_at, latest_ofd_at, delivered_at,
       unable_at, returned_at, last_attempted_at, updated_at AS valid_from, valid_to
FROM counting WHERE change_type <> 'delete'
