-- The driver summary of every non-NULL hub for one day, each hub with its own Grand Total.
WITH all_hubs AS (SELECT DISTINCT hub FROM shipments WHERE hub IS NOT NULL),
still_out AS (
    SELECT hub, driver, count(*) AS out_on_road FROM shipments
    WHERE status = 'Out-For-Delivery' AND CAST(latest_ofd_at AS DATE) = DATE '$day' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY hub, driver
),
grouped AS (
    SELECT hub, driver, vehicle_model,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered, count(unable_at) AS unable, count(returned_at) AS returned
    FROM shipments
    WHERE CAST(delivered_at AS DATE) = DATE '$day' AND hub IS NOT NULL AND driver IS NOT NULL AND vehicle_model IS NOT NULL
    GROUP BY hub, driver, vehicle_model
),
per_driver AS (
    SELECT g.hub, g.driver, g.vehicle_model, g.delivered, g.unable, g.returned, coalesce(o.out_on_road, 0) AS out_on_road
    FROM grouped g LEFT JOIN still_out o USING (hub, driver)
),
rows_ AS (
    SELECT hub, driver, vehicle_model, delivered + unable + returned + out_on_road AS total_orders,
           delivered, unable, returned, out_on_road FROM per_driver
    UNION ALL
    SELECT a.hub, 'Grand Total', '', coalesce(sum(p.delivered + p.unable + p.returned + p.out_on_road), 0),
           coalesce(sum(p.delivered), 0), coalesce(sum(p.unable), 0), coalesce(sum(p.returned), 0), coalesce(sum(p.out_on_road), 0)
    FROM all_hubs a LEFT JOIN per_driver p USING (hub) GROUP BY a.hub
)
SELECT hub, driver, vehicle_model, total_orders::BIGINT AS total_orders, delivered::BIGINT AS delivered,
       unable::BIGINT AS unable, returned::BIGINT AS returned, out_on_road::BIGINT AS out_on_road,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc(delivered::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS delivered_pct
FROM rows_
