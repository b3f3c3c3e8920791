-- Per driver and day: first dispatch, last delivery attempt, hours between and attempts.
WITH shipment AS (
    SELECT DISTINCT shipment_id, driver, first_ofd_at, latest_ofd_at, delivered_at, unable_at FROM shipments
),
e AS (
    SELECT driver, first_ofd_at AS t, true AS dispatch FROM shipment
    UNION ALL SELECT driver, latest_ofd_at, true FROM shipment
    UNION ALL SELECT driver, delivered_at, false FROM shipment
    UNION ALL SELECT driver, unable_at, false FROM shipment
),
s AS (
    SELECT driver, CAST(t AS DATE) AS activity_date,
           min(t) FILTER (WHERE dispatch) AS first_dispatch_at,
           max(t) FILTER (WHERE NOT dispatch) AS last_attempt_at,
           count(*) FILTER (WHERE NOT dispatch)::BIGINT AS attempts
    FROM e WHERE driver IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
)
SELECT driver, activity_date, first_dispatch_at, last_attempt_at, attempts,
       CASE WHEN last_attempt_at >= first_dispatch_at
            THEN epoch_us(last_attempt_at - first_dispatch_at)::DOUBLE / 3600000000 END AS shift_hours
FROM s
