-- Drivers per primary hub.
WITH per_driver AS (
    SELECT driver, hub, count(delivered_at) AS n
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY driver, hub
),
primary_hub AS (
    SELECT driver, hub FROM (
        SELECT driver, hub, row_number() OVER (PARTITION BY driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1
)
SELECT hub, count(*)::BIGINT AS vehicles FROM primary_hub GROUP BY hub
