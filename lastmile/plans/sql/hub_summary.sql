-- Hub scorecard for one day with a Grand Total row.
WITH outcomes AS (
    SELECT hub,
           count(*) FILTER (WHERE status = 'Delivered' AND CAST(delivered_at AS DATE) = DATE '$day') AS delivered,
           count(*) FILTER (WHERE CAST(unable_at AS DATE) = DATE '$day') AS unable,
           count(*) FILTER (WHERE CAST(returned_at AS DATE) = DATE '$day') AS returned,
           count(*) FILTER (WHERE status = 'Out-For-Delivery' AND CAST(latest_ofd_at AS DATE) = DATE '$day') AS out_on_road,
           count(*) FILTER (WHERE status IN ('Picked', 'At-Hub', 'Returned-To-Hub')
                              AND picked_at < TIMESTAMP '$day 15:00:00'
                              AND last_attempted_at < TIMESTAMP '$day 00:00:00') AS backlog
    FROM shipments WHERE hub IS NOT NULL GROUP BY hub
),
per_driver AS (
    SELECT driver, hub, count(delivered_at) AS n
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY driver, hub
),
primary_hub AS (
    SELECT driver, hub FROM (
        SELECT driver, hub, row_number() OVER (PARTITION BY driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1
),
vehicles AS (SELECT hub, count(*) AS vehicles FROM primary_hub GROUP BY hub),
per_hub AS (
    SELECT o.hub, coalesce(v.vehicles, 0) AS vehicles,
           o.delivered + o.unable + o.returned + o.out_on_road AS total_orders,
           o.delivered, o.unable, o.returned, o.out_on_road, o.backlog
    FROM outcomes o LEFT JOIN vehicles v USING (hub)
),
with_total AS (
    SELECT * FROM per_hub
    UNION ALL
    SELECT 'Grand Total', coalesce(sum(vehicles), 0), coalesce(sum(total_orders), 0), coalesce(sum(delivered), 0),
           coalesce(sum(unable), 0), coalesce(sum(returned), 0), coalesce(sum(out_on_road), 0), coalesce(sum(backlog), 0)
    FROM per_hub
)
SELECT hub, vehicles::BIGINT AS vehicles, total_orders::BIGINT AS total_orders, delivered::BIGINT AS delivered,
       unable::BIGINT AS unable, returned::BIGINT AS returned, out_on_road::BIGINT AS out_on_road,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc((delivered + unable + returned)::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS attempt_pct,
       CASE WHEN total_orders = 0 THEN '0%'
            ELSE CAST(trunc(delivered::DOUBLE / total_orders * 100)::BIGINT AS VARCHAR) || '%' END AS delivered_pct,
       backlog::BIGINT AS backlog
FROM with_total
