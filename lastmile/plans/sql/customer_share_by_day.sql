-- Key-account pickup totals and shares for every date of the span.
WITH dist AS (
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d)),
accounts AS (SELECT DISTINCT shipper_name AS customer FROM shippers WHERE key_account AND shipper_name IS NOT NULL),
counts AS (
    SELECT CAST(s.picked_at AS DATE) AS report_date, s.customer, t.bucket_order, count(*) AS orders
    FROM shipments s JOIN time_slots t ON hour(s.picked_at) >= t.start_hour AND hour(s.picked_at) < t.end_hour
    GROUP BY 1, 2, 3
)
SELECT d.report_date, a.customer, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM dates d CROSS JOIN accounts a CROSS JOIN time_slots t
LEFT JOIN counts c ON c.report_date = d.report_date AND c.customer = a.customer AND c.bucket_order = t.bucket_order
),
totals AS (SELECT report_date, customer, sum(orders)::BIGINT AS orders FROM dist GROUP BY 1, 2)
SELECT report_date, customer, orders,
       CASE WHEN sum(orders) OVER (PARTITION BY report_date) = 0 THEN NULL
            ELSE round_even(orders::DOUBLE / sum(orders) OVER (PARTITION BY report_date) * 100 * 10, 0) / 10 END AS share
FROM totals
