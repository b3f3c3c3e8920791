WITH latest AS (
  SELECT * FROM shipment_updates
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) = 1
), agreed AS (
  SELECT s.shipper_name AS customer, min(t.allowed_hours) AS allowed_hours
  FROM shippers s JOIN sla_targets t ON s.segment = t.segment GROUP BY s.shipper_name
), due AS (
  SELECT l.*, l.picked_at + to_hours(a.allowed_hours) AS due_at
  FROM latest l JOIN agreed a ON l.customer = a.customer
  WHERE l.change_type <> 'delete' AND l.status <> 'Cancelled'
)
SELECT shipment_id, hub, driver, customer, due_at, delivered_at
FROM due
WHERE due_at <= TIMESTAMP '$snapshot_end' AND (delivered_at IS NULL OR delivered_at > due_at)
