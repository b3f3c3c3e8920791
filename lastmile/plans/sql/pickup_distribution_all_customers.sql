-- Pickups per slot on one day for every customer text with a pickup that day, zero-filled.
WITH day_rows AS (SELECT * FROM shipments WHERE CAST(picked_at AS DATE) = DATE '$day' AND customer IS NOT NULL),
customers AS (SELECT DISTINCT customer FROM day_rows),
counts AS (
    SELECT d.customer, t.bucket_order, count(*) AS orders
    FROM day_rows d JOIN time_slots t ON hour(d.picked_at) >= t.start_hour AND hour(d.picked_at) < t.end_hour
    GROUP BY d.customer, t.bucket_order
)
SELECT a.customer, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM customers a CROSS JOIN time_slots t
LEFT JOIN counts c ON c.customer = a.customer AND c.bucket_order = t.bucket_order
