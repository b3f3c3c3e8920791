-- Bikes and auto rickshaws per hub by the primary hub-and-model assignment.
WITH per_group AS (
    SELECT driver, hub, vehicle_model, count(delivered_at) AS n
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day'
      AND driver IS NOT NULL AND hub IS NOT NULL AND vehicle_model IS NOT NULL
    GROUP BY driver, hub, vehicle_model
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY driver ORDER BY n DESC, hub, vehicle_model) AS rn FROM per_group
    ) WHERE rn = 1
)
SELECT hub,
       count(*) FILTER (WHERE vehicle_model = 'Bike')::BIGINT AS bikes,
       count(*) FILTER (WHERE vehicle_model = 'Auto Rickshaw')::BIGINT AS autos
FROM kept
WHERE vehicle_model IN ('Bike', 'Auto Rickshaw')
GROUP BY hub
