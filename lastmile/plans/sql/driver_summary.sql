-- Driver summary at the rank-1 dashboard hub for one day, with a Grand Total row.
WITH h AS (SELECT hub_name AS hub FROM hubs WHERE dashboard_rank = 1),
delivered_rows AS (
    SELECT s.* FROM shipments s JOIN h ON s.hub = h.hub WHERE CAST(s.delivered_at AS DATE) = DATE '$day'
),
still_out AS (
    SELECT s.driver, count(*) AS out_on_road
    FROM shipments s JOIN h ON s.hub = h.hub
    WHERE s.status = 'Out-For-Delivery' AND CAST(s.latest_ofd_at AS DATE) = DATE '$day' AND s.driver IS NOT NULL
    GROUP BY s.driver
),
grouped AS (
    SELECT driver, vehicle_model,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered,
           count(unable_at) AS unable, count(returned_at) AS returned
    FROM delivered_rows WHERE driver IS NOT NULL AND vehicle_model IS NOT NULL
    GROUP BY driver, vehicle_model
),
per_driver AS (
    SELECT g.driver, g.vehicle_model, g.delivered, g.unable, g.returned, coalesce(o.out_on_road, 0) AS out_on_road
    FROM grouped g LEFT JOIN still_out o USING (driver)
),
with_total AS (
    SELECT driver, vehicle_model, delivered + unable + returned + out_on_road AS total_orders,
           delivered, unable, returned, out_on_road FROM per_driver
    UNION ALL
    SELECT 'Grand Total', '', coalesce(sum(delivered + unable + returned + out_on_road), 0), coalesce(sum(delivered), 0),
           coalesce(sum(unable), 0), coalesce(sum(returned), 0), coalesce(sum(out_on_road), 0)
    FROM per_driver
)
SELECT driver, vehicle_model, total_orders::BIGINT AS total_orders, delivered::BIGINT AS delivered,
       unable::BIGINT AS unable, returned::BIGINT AS returned, out_on_road::BIGINT AS out_on_road,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc(delivered::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS delivered_pct
FROM with_total
