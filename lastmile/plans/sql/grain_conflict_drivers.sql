-- Drivers placed at different hubs by the hub grain and the hub-and-model grain.
WITH rows_ AS (SELECT * FROM shipments WHERE CAST(latest_ofd_at AS DATE) = DATE '$day'),
by_hub AS (
    SELECT driver, hub FROM (
        SELECT driver, hub, row_number() OVER (PARTITION BY driver ORDER BY count(delivered_at) DESC, hub) AS rn
        FROM rows_ WHERE driver IS NOT NULL AND hub IS NOT NULL GROUP BY driver, hub
    ) WHERE rn = 1
),
by_model AS (
    SELECT driver, hub FROM (
        SELECT driver, hub, vehicle_model,
               row_number() OVER (PARTITION BY driver ORDER BY count(delivered_at) DESC, hub, vehicle_model) AS rn
        FROM rows_ WHERE driver IS NOT NULL AND hub IS NOT NULL AND vehicle_model IS NOT NULL
        GROUP BY driver, hub, vehicle_model
    ) WHERE rn = 1
)
SELECT h.driver, h.hub AS hub_grain_hub, m.hub AS model_grain_hub
FROM by_hub h JOIN by_model m USING (driver) WHERE h.hub <> m.hub
