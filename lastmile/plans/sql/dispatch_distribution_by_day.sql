-- First dispatches per listed hub, date and slot over the span, zero-filled.
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d)),
listed AS (SELECT DISTINCT hub_name AS hub FROM hubs WHERE on_dashboard),
counts AS (
    SELECT CAST(s.first_ofd_at AS DATE) AS report_date, s.hub, t.bucket_order, count(*) AS orders
    FROM shipments s JOIN time_slots t ON hour(s.first_ofd_at) >= t.start_hour AND hour(s.first_ofd_at) < t.end_hour
    GROUP BY 1, 2, 3
)
SELECT d.report_date, l.hub, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM dates d CROSS JOIN listed l CROSS JOIN time_slots t
LEFT JOIN counts c ON c.report_date = d.report_date AND c.hub = l.hub AND c.bucket_order = t.bucket_order
