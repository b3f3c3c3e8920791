-- Each active driver's hub with the most deliveries; ties to the smallest hub.
WITH per_driver AS (
    SELECT driver, hub, count(delivered_at) AS deliveries
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY driver, hub
)
SELECT driver, hub, deliveries::BIGINT AS deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY driver ORDER BY deliveries DESC, hub) AS rn FROM per_driver
) WHERE rn = 1
