-- First dispatches per slot on one day for every non-NULL hub of the table, zero-filled.
WITH all_hubs AS (SELECT DISTINCT hub FROM shipments WHERE hub IS NOT NULL),
counts AS (
    SELECT s.hub, t.bucket_order, count(*) AS orders
    FROM shipments s JOIN time_slots t
      ON hour(s.first_ofd_at) >= t.start_hour AND hour(s.first_ofd_at) < t.end_hour
    WHERE CAST(s.first_ofd_at AS DATE) = DATE '$day'
    GROUP BY s.hub, t.bucket_order
)
SELECT a.hub, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM all_hubs a CROSS JOIN time_slots t
LEFT JOIN counts c ON c.hub = a.hub AND c.bucket_order = t.bucket_order
