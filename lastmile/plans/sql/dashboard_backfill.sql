-- Driver summaries (with each pair's Grand Total) for every runnable requested (report_date, hub).
WITH r AS (
    SELECT q.*, q.hub IN (SELECT hub_name FROM hubs WHERE hub_name IS NOT NULL) AS known,
           q.report_date BETWEEN DATE '$start' AND DATE '$end' AS in_range
    FROM run_requests q
),
pairs AS (SELECT DISTINCT report_date, hub FROM r WHERE hub IS NOT NULL AND known AND in_range),
still_out AS (
    SELECT p.report_date, p.hub, s.driver, count(*) AS out_on_road
    FROM pairs p JOIN shipments s ON s.hub = p.hub AND CAST(s.latest_ofd_at AS DATE) = p.report_date
    WHERE s.status = 'Out-For-Delivery' AND s.driver IS NOT NULL
    GROUP BY 1, 2, 3
),
grouped AS (
    SELECT p.report_date, p.hub, s.driver, s.vehicle_model,
           count(*) FILTER (WHERE s.status = 'Delivered') AS delivered,
           count(s.unable_at) AS unable, count(s.returned_at) AS returned
    FROM pairs p JOIN shipments s ON s.hub = p.hub AND CAST(s.delivered_at AS DATE) = p.report_date
    WHERE s.driver IS NOT NULL AND s.vehicle_model IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
per_driver AS (
    SELECT g.*, coalesce(o.out_on_road, 0) AS out_on_road
    FROM grouped g LEFT JOIN still_out o USING (report_date, hub, driver)
),
rows_ AS (
    SELECT report_date, hub, driver, vehicle_model, delivered + unable + returned + out_on_road AS total_orders,
           delivered, unable, returned, out_on_road FROM per_driver
    UNION ALL
    SELECT p.report_date, p.hub, 'Grand Total', '', coalesce(sum(d.delivered + d.unable + d.returned + d.out_on_road), 0),
           coalesce(sum(d.delivered), 0), coalesce(sum(d.unable), 0), coalesce(sum(d.returned), 0), coalesce(sum(d.out_on_road), 0)
    FROM pairs p LEFT JOIN per_driver d USING (report_date, hub) GROUP BY p.report_date, p.hub
)
SELECT report_date, hub, driver, vehicle_model, total_orders::BIGINT AS total_orders, delivered::BIGINT AS delivered,
       unable::BIGINT AS unable, returned::BIGINT AS returned, out_on_road::BIGINT AS out_on_road,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc(delivered::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS delivered_pct
FROM rows_
