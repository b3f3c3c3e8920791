-- Each active driver's (hub, model) group with the most deliveries; ties to the smallest hub, then model.
WITH per_group AS (
    SELECT driver, hub, vehicle_model, count(delivered_at) AS deliveries
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day'
      AND driver IS NOT NULL AND hub IS NOT NULL AND vehicle_model IS NOT NULL
    GROUP BY driver, hub, vehicle_model
)
SELECT driver, hub, vehicle_model, deliveries::BIGINT AS deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY driver ORDER BY deliveries DESC, hub, vehicle_model) AS rn FROM per_group
) WHERE rn = 1
