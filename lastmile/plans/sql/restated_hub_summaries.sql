-- Scorecard figures of each day up to the last full one that differ between the records arrived by its end and those known now.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS closes
    FROM generate_series(TIMESTAMP '$start', TIMESTAMP '$last_full_day', INTERVAL 1 DAY) AS s(d)
),
versions AS (SELECT day, closes, restated FROM days, (VALUES (true), (false)) AS v(restated)),
states AS (
    SELECT * FROM (
        SELECT v.day, v.closes, v.restated, u.*,
               row_number() OVER (PARTITION BY v.day, v.restated, shipment_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) AS rn
        FROM versions v JOIN shipment_updates u ON updated_at <= closes AND (restated OR received_at <= closes)
    ) WHERE rn = 1 AND change_type <> 'delete' AND hub IS NOT NULL
),
outcomes AS (
    SELECT day, restated, hub,
           count(*) FILTER (WHERE status = 'Delivered' AND CAST(delivered_at AS DATE) = day) AS delivered,
           count(*) FILTER (WHERE CAST(unable_at AS DATE) = day) AS unable,
           count(*) FILTER (WHERE CAST(returned_at AS DATE) = day) AS returned,
           count(*) FILTER (WHERE status = 'Out-For-Delivery' AND CAST(latest_ofd_at AS DATE) = day) AS out_on_road,
           count(*) FILTER (WHERE status IN ('Picked', 'At-Hub', 'Returned-To-Hub')
                              AND picked_at < closes - INTERVAL 9 HOUR AND last_attempted_at < closes - INTERVAL 24 HOUR) AS backlog
    FROM states GROUP BY ALL
),
per_driver AS (
    SELECT day, restated, driver, hub, count(delivered_at) AS n
    FROM states WHERE CAST(latest_ofd_at AS DATE) = day AND driver IS NOT NULL GROUP BY ALL
),
vehicles AS (
    SELECT day, restated, hub, count(*) AS vehicles FROM (
        SELECT *, row_number() OVER (PARTITION BY day, restated, driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1 GROUP BY ALL
),
figures AS (
    SELECT day, restated, hub, unnest([
        {'measure': 'vehicles', 'n': coalesce(vehicles, 0)},
        {'measure': 'total_orders', 'n': delivered + unable + returned + out_on_road},
        {'measure': 'delivered', 'n': delivered}, {'measure': 'unable', 'n': unable}, {'measure': 'returned', 'n': returned},
        {'measure': 'out_on_road', 'n': out_on_road}, {'measure': 'backlog', 'n': backlog}], recursive := true)
    FROM outcomes LEFT JOIN vehicles USING (day, restated, hub)
)
SELECT day AS report_date, hub, measure,
       CAST(coalesce(sum(n) FILTER (WHERE NOT restated), 0) AS BIGINT) AS published,
       CAST(coalesce(sum(n) FILTER (WHERE restated), 0) AS BIGINT) AS restated
FROM figures GROUP BY ALL
HAVING coalesce(sum(n) FILTER (WHERE NOT restated), 0) <> coalesce(sum(n) FILTER (WHERE restated), 0)
