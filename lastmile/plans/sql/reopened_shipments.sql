WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY received_at DESC, update_id DESC) AS place
  FROM shipment_updates
), states AS (
  SELECT shipment_id, hub, driver, updated_at, CASE WHEN change_type <> 'delete' THEN status END AS state
  FROM ranked WHERE place = 1
), marked AS (
  SELECT *, lag(state) OVER (PARTITION BY shipment_id ORDER BY updated_at) AS last_state FROM states
), turns AS (
  SELECT * FROM marked WHERE state IS DISTINCT FROM last_state
)
SELECT later.shipment_id, closed.hub, closed.driver, closed.state AS closed_status, closed.updated_at AS closed_at,
       later.state AS reopened_status, later.updated_at AS reopened_at
FROM turns AS later
ASOF JOIN turns AS closed ON later.shipment_id = closed.shipment_id AND later.updated_at > closed.updated_at
WHERE closed.state IN ('Delivered', 'Returned') AND later.state IS NOT NULL
