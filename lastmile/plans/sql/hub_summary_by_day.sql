-- The hub scorecard with its Grand Total for every date of the span (brute force over dates).
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d)),
all_hubs AS (SELECT DISTINCT hub FROM shipments WHERE hub IS NOT NULL),
grid AS (SELECT report_date, hub FROM dates CROSS JOIN all_hubs),
outcomes AS (
    SELECT g.report_date, g.hub,
           count(s.hub) FILTER (WHERE s.status = 'Delivered' AND CAST(s.delivered_at AS DATE) = g.report_date) AS delivered,
           count(s.hub) FILTER (WHERE CAST(s.unable_at AS DATE) = g.report_date) AS unable,
           count(s.hub) FILTER (WHERE CAST(s.returned_at AS DATE) = g.report_date) AS returned,
           count(s.hub) FILTER (WHERE s.status = 'Out-For-Delivery' AND CAST(s.latest_ofd_at AS DATE) = g.report_date) AS out_on_road,
           count(s.hub) FILTER (WHERE s.status IN ('Picked', 'At-Hub', 'Returned-To-Hub')
                                  AND s.picked_at < CAST(g.report_date AS TIMESTAMP) + INTERVAL 15 HOUR
                                  AND s.last_attempted_at < CAST(g.report_date AS TIMESTAMP)) AS backlog
    FROM grid g LEFT JOIN shipments s ON s.hub = g.hub
    GROUP BY g.report_date, g.hub
),
per_driver AS (
    SELECT CAST(latest_ofd_at AS DATE) AS report_date, driver, hub, count(delivered_at) AS n
    FROM shipments WHERE driver IS NOT NULL AND hub IS NOT NULL AND latest_ofd_at IS NOT NULL
    GROUP BY 1, 2, 3
),
primary_hub AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date, driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1
),
vehicles AS (SELECT report_date, hub, count(*) AS vehicles FROM primary_hub GROUP BY 1, 2),
per_hub AS (
    SELECT o.report_date, o.hub, coalesce(v.vehicles, 0) AS vehicles,
           o.delivered + o.unable + o.returned + o.out_on_road AS total_orders,
           o.delivered, o.unable, o.returned, o.out_on_road, o.backlog
    FROM outcomes o LEFT JOIN vehicles v USING (report_date, hub)
),
with_total AS (
    SELECT * FROM per_hub
    UNION ALL
    SELECT report_date, 'Grand Total', sum(vehicles), sum(total_orders), sum(delivered), sum(unable), sum(returned),
           sum(out_on_road), sum(backlog)
    FROM per_hub GROUP BY report_date
)
SELECT report_date, hub, vehicles::BIGINT AS vehicles, total_orders::BIGINT AS total_orders, delivered::BIGINT AS delivered,
       unable::BIGINT AS unable, returned::BIGINT AS returned, out_on_road::BIGINT AS out_on_road,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc((delivered + unable + returned)::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS attempt_pct,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc(delivered::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS delivered_pct,
       backlog::BIGINT AS backlog
FROM with_total
