-- Distinct rows whose status disagrees with their times or is not a known status.
WITH d AS (SELECT DISTINCT * FROM shipments)
SELECT DISTINCT shipment_id, issue, status FROM (
    SELECT shipment_id, 'delivered_without_time' AS issue, status FROM d WHERE status = 'Delivered' AND delivered_at IS NULL
    UNION ALL
    SELECT shipment_id, 'out_without_time', status FROM d WHERE status = 'Out-For-Delivery' AND latest_ofd_at IS NULL
    UNION ALL
    SELECT shipment_id, 'unknown_status', status FROM d
    WHERE status IS NULL OR status NOT IN ('Delivered', 'Out-For-Delivery', 'Picked', 'At-Hub', 'Returned-To-Hub', 'Returned', 'Cancelled', 'Lost')
)
