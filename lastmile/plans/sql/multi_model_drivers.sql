-- Drivers seen with two or more vehicle models among the day's delivered or dispatched rows.
WITH r AS (
    SELECT driver, vehicle_model FROM shipments
    WHERE (CAST(delivered_at AS DATE) = DATE '$day' OR CAST(latest_ofd_at AS DATE) = DATE '$day')
      AND driver IS NOT NULL AND vehicle_model IS NOT NULL
)
SELECT driver, list_sort(list_distinct(list(vehicle_model))) AS models, count(*)::BIGINT AS rows
FROM r GROUP BY driver HAVING count(DISTINCT vehicle_model) >= 2
