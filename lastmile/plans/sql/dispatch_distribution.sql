-- First dispatches per listed hub and slot on one day, zero-filled over listed hubs x slots.
WITH listed AS (SELECT DISTINCT hub_name AS hub FROM hubs WHERE on_dashboard),
counts AS (
    SELECT s.hub, t.bucket_order, count(*) AS orders
    FROM shipments s JOIN time_slots t
      ON hour(s.first_ofd_at) >= t.start_hour AND hour(s.first_ofd_at) < t.end_hour
    WHERE CAST(s.first_ofd_at AS DATE) = DATE '$day'
    GROUP BY s.hub, t.bucket_order
)
SELECT l.hub, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM listed l CROSS JOIN time_slots t
LEFT JOIN counts c ON c.hub = l.hub AND c.bucket_order = t.bucket_order
