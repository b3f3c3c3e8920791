-- Pickups per key account on one day and share of all key-account pickups.
WITH dist AS (
WITH accounts AS (SELECT DISTINCT shipper_name AS customer FROM shippers WHERE key_account AND shipper_name IS NOT NULL),
counts AS (
    SELECT s.customer, t.bucket_order, count(*) AS orders
    FROM shipments s JOIN time_slots t
      ON hour(s.picked_at) >= t.start_hour AND hour(s.picked_at) < t.end_hour
    WHERE CAST(s.picked_at AS DATE) = DATE '$day'
    GROUP BY s.customer, t.bucket_order
)
SELECT a.customer, t.time_bucket, t.bucket_order::INTEGER AS bucket_order, coalesce(c.orders, 0)::BIGINT AS orders
FROM accounts a CROSS JOIN time_slots t
LEFT JOIN counts c ON c.customer = a.customer AND c.bucket_order = t.bucket_order
),
totals AS (SELECT customer, sum(orders)::BIGINT AS orders FROM dist GROUP BY customer)
SELECT customer, orders,
       CASE WHEN sum(orders) OVER () = 0 THEN NULL
            ELSE round_even(orders::DOUBLE / sum(orders) OVER () * 100 * 10, 0) / 10 END AS share
FROM totals
