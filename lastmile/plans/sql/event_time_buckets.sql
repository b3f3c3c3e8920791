-- How often each lifecycle time falls in each slot, over the whole snapshot.
WITH events AS (
    SELECT 'picked_at' AS event, hour(picked_at) AS h FROM shipments
    UNION ALL SELECT 'first_ofd_at', hour(first_ofd_at) FROM shipments
    UNION ALL SELECT 'latest_ofd_at', hour(latest_ofd_at) FROM shipments
    UNION ALL SELECT 'delivered_at', hour(delivered_at) FROM shipments
    UNION ALL SELECT 'unable_at', hour(unable_at) FROM shipments
    UNION ALL SELECT 'returned_at', hour(returned_at) FROM shipments
    UNION ALL SELECT 'last_attempted_at', hour(last_attempted_at) FROM shipments
),
names AS (SELECT DISTINCT event FROM events),
counts AS (
    SELECT e.event, t.bucket_order, count(*) AS n
    FROM events e JOIN time_slots t ON e.h >= t.start_hour AND e.h < t.end_hour
    GROUP BY e.event, t.bucket_order
)
SELECT n.event, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.n, 0)::BIGINT AS events
FROM names n CROSS JOIN time_slots t
LEFT JOIN counts c ON c.event = n.event AND c.bucket_order = t.bucket_order
