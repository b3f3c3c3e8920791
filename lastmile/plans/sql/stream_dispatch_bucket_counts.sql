-- Per hub, date and slot of first dispatch over the whole change stream: distinct shipments.
SELECT u.hub, CAST(u.first_ofd_at AS DATE) AS activity_date, t.time_bucket, t.bucket_order::INTEGER AS bucket_order,
       count(DISTINCT u.shipment_id)::BIGINT AS shipments
FROM shipment_updates u JOIN time_slots t ON hour(u.first_ofd_at) >= t.start_hour AND hour(u.first_ofd_at) < t.end_hour
WHERE u.hub IS NOT NULL AND u.first_ofd_at IS NOT NULL
GROUP BY 1, 2, 3, 4
