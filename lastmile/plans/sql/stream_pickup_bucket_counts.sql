-- Per key account, date and slot of pickup over the whole change stream: distinct shipments.
SELECT u.customer, CAST(u.picked_at AS DATE) AS activity_date, t.time_bucket, t.bucket_order::INTEGER AS bucket_order,
       count(DISTINCT u.shipment_id)::BIGINT AS shipments
FROM shipment_updates u JOIN time_slots t ON hour(u.picked_at) >= t.start_hour AND hour(u.picked_at) < t.end_hour
WHERE u.picked_at IS NOT NULL
  AND u.customer IN (SELECT shipper_name FROM shippers WHERE key_account AND shipper_name IS NOT NULL)
GROUP BY 1, 2, 3, 4
