-- The snapshot with the change stream upserted: one current row per shipment, deletes applied.
WITH target AS (SELECT DISTINCT * FROM shipments),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
        FROM shipment_updates
    ) WHERE rn = 1
),
ids AS (SELECT shipment_id FROM target UNION SELECT shipment_id FROM w)
SELECT i.shipment_id, t.awb,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.status ELSE t.status END AS status,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.hub ELSE t.hub END AS hub,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.driver ELSE t.driver END AS driver,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.vehicle_model ELSE t.vehicle_model END AS vehicle_model,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.customer ELSE t.customer END AS customer,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.picked_at ELSE t.picked_at END AS picked_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.first_ofd_at ELSE t.first_ofd_at END AS first_ofd_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.latest_ofd_at ELSE t.latest_ofd_at END AS latest_ofd_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.delivered_at ELSE t.delivered_at END AS delivered_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.unable_at ELSE t.unable_at END AS unable_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.returned_at ELSE t.returned_at END AS returned_at,
       CASE WHEN w.shipment_id IS NOT NULL THEN w.last_attempted_at ELSE t.last_attempted_at END AS last_attempted_at,
       t.weight_grams, t.cod_amount, t.drop_address
FROM ids i LEFT JOIN target t USING (shipment_id) LEFT JOIN w USING (shipment_id)
WHERE w.change_type IS NULL OR w.change_type <> 'delete'
