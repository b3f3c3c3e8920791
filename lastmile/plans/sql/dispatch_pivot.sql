-- Wide first-dispatch table: one row per listed hub, one column per slot.
WITH dist AS (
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
)
SELECT hub,
       sum(CASE WHEN time_bucket = '12AM-1AM' THEN orders ELSE 0 END)::BIGINT AS slot_12am_1am,
       sum(CASE WHEN time_bucket = '1AM-2AM' THEN orders ELSE 0 END)::BIGINT AS slot_1am_2am,
       sum(CASE WHEN time_bucket = '2AM-3AM' THEN orders ELSE 0 END)::BIGINT AS slot_2am_3am,
       sum(CASE WHEN time_bucket = '3AM-4AM' THEN orders ELSE 0 END)::BIGINT AS slot_3am_4am,
       sum(CASE WHEN time_bucket = '4AM-5AM' THEN orders ELSE 0 END)::BIGINT AS slot_4am_5am,
       sum(CASE WHEN time_bucket = '5AM-6AM' THEN orders ELSE 0 END)::BIGINT AS slot_5am_6am,
       sum(CASE WHEN time_bucket = '6AM-9AM' THEN orders ELSE 0 END)::BIGINT AS slot_6am_9am,
       sum(CASE WHEN time_bucket = '9AM-11AM' THEN orders ELSE 0 END)::BIGINT AS slot_9am_11am,
       sum(CASE WHEN time_bucket = '11AM-1PM' THEN orders ELSE 0 END)::BIGINT AS slot_11am_1pm,
       sum(CASE WHEN time_bucket = '1PM-3PM' THEN orders ELSE 0 END)::BIGINT AS slot_1pm_3pm,
       sum(CASE WHEN time_bucket = '3PM-4PM' THEN orders ELSE 0 END)::BIGINT AS slot_3pm_4pm,
       sum(CASE WHEN time_bucket = '4PM-5PM' THEN orders ELSE 0 END)::BIGINT AS slot_4pm_5pm,
       sum(CASE WHEN time_bucket = '5PM-6PM' THEN orders ELSE 0 END)::BIGINT AS slot_5pm_6pm,
       sum(CASE WHEN time_bucket = '6PM-7PM' THEN orders ELSE 0 END)::BIGINT AS slot_6pm_7pm,
       sum(CASE WHEN time_bucket = '7PM-9PM' THEN orders ELSE 0 END)::BIGINT AS slot_7pm_9pm,
       sum(CASE WHEN time_bucket = '9PM-11PM' THEN orders ELSE 0 END)::BIGINT AS slot_9pm_11pm,
       sum(CASE WHEN time_bucket = '11PM-12AM' THEN orders ELSE 0 END)::BIGINT AS slot_11pm_12am
FROM dist GROUP BY hub
