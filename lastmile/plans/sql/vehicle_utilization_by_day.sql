-- Vehicle mix, shares and productivity per hub for every date of the span.
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d)),
all_hubs AS (SELECT DISTINCT hub FROM shipments WHERE hub IS NOT NULL),
per_group AS (
    SELECT CAST(latest_ofd_at AS DATE) AS report_date, driver, hub, vehicle_model, count(delivered_at) AS n
    FROM shipments
    WHERE latest_ofd_at IS NOT NULL AND driver IS NOT NULL AND hub IS NOT NULL AND vehicle_model IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date, driver ORDER BY n DESC, hub, vehicle_model) AS rn FROM per_group
    ) WHERE rn = 1
),
mix AS (
    SELECT report_date, hub,
           count(*) FILTER (WHERE vehicle_model = 'Bike') AS bikes,
           count(*) FILTER (WHERE vehicle_model = 'Auto Rickshaw') AS autos
    FROM kept WHERE vehicle_model IN ('Bike', 'Auto Rickshaw') GROUP BY 1, 2
),
delivered AS (
    SELECT CAST(delivered_at AS DATE) AS report_date, hub, count(*) AS delivered
    FROM shipments WHERE status = 'Delivered' AND hub IS NOT NULL AND delivered_at IS NOT NULL GROUP BY 1, 2
),
joined AS (
    SELECT d.report_date, h.hub, m.bikes, m.autos, m.bikes + m.autos AS total_vehicles, coalesce(x.delivered, 0) AS delivered
    FROM dates d CROSS JOIN all_hubs h
    LEFT JOIN mix m ON m.report_date = d.report_date AND m.hub = h.hub
    LEFT JOIN delivered x ON x.report_date = d.report_date AND x.hub = h.hub
)
SELECT report_date, hub, bikes::BIGINT AS bikes, autos::BIGINT AS autos, total_vehicles::BIGINT AS total_vehicles,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN '0.0%'
            ELSE CAST(CAST(printf('%.2f', bikes::DOUBLE / total_vehicles * 100) AS DOUBLE) AS VARCHAR) || '%' END AS bike_pct,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN '0.0%'
            ELSE CAST(CAST(printf('%.2f', autos::DOUBLE / total_vehicles * 100) AS DOUBLE) AS VARCHAR) || '%' END AS auto_pct,
       CASE WHEN coalesce(total_vehicles, 0) = 0 THEN 0.0
            ELSE CAST(printf('%.2f', delivered::DOUBLE / total_vehicles) AS DOUBLE) END AS productivity
FROM joined
