-- Vehicle mix, shares and deliveries per vehicle for every hub in the table.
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
),
mix AS (
    SELECT hub,
           count(*) FILTER (WHERE vehicle_model = 'Bike') AS bikes,
           count(*) FILTER (WHERE vehicle_model = 'Auto Rickshaw') AS autos
    FROM kept WHERE vehicle_model IN ('Bike', 'Auto Rickshaw') GROUP BY hub
),
delivered AS (
    SELECT hub, count(*) FILTER (WHERE status = 'Delivered' AND CAST(delivered_at AS DATE) = DATE '$day') AS delivered
    FROM shipments WHERE hub IS NOT NULL GROUP BY hub
),
joined AS (
    SELECT d.hub, m.bikes, m.autos, m.bikes + m.autos AS total_vehicles, d.delivered
    FROM delivered d LEFT JOIN mix m USING (hub)
)
SELECT hub, bikes::BIGINT AS bikes, autos::BIGINT AS autos, total_vehicles::BIGINT AS total_vehicles,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN '0.0%'
            ELSE CAST(CAST(printf('%.2f', bikes::DOUBLE / total_vehicles * 100) AS DOUBLE) AS VARCHAR) || '%' END AS bike_pct,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN '0.0%'
            ELSE CAST(CAST(printf('%.2f', autos::DOUBLE / total_vehicles * 100) AS DOUBLE) AS VARCHAR) || '%' END AS auto_pct,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN 0.0
            ELSE CAST(printf('%.2f', delivered::DOUBLE / total_vehicles) AS DOUBLE) END AS productivity
FROM joined
