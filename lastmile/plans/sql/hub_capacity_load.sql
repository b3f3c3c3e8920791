-- Per hub and day: shipments dispatched per active vehicle against the previous week's average load.
WITH dates AS (SELECT CAST(d AS DATE) AS report_date
               FROM generate_series(DATE '$start' - INTERVAL 7 DAY, DATE '$end', INTERVAL 1 DAY) t(d)),
dispatched AS (
    SELECT hub, CAST(latest_ofd_at AS DATE) AS report_date, count(*) AS dispatched FROM shipments
    WHERE hub IS NOT NULL AND CAST(latest_ofd_at AS DATE) BETWEEN DATE '$start' - INTERVAL 7 DAY AND DATE '$end'
    GROUP BY 1, 2
),
per_driver AS (
    SELECT CAST(latest_ofd_at AS DATE) AS report_date, driver, hub, count(delivered_at) AS n FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) BETWEEN DATE '$start' - INTERVAL 7 DAY AND DATE '$end'
      AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY 1, 2, 3
),
vehicles AS (
    SELECT report_date, hub, count(*) AS vehicles FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date, driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1 GROUP BY 1, 2
),
grid AS (SELECT h.hub, d.report_date FROM (SELECT DISTINCT hub FROM dispatched) h CROSS JOIN dates d),
daily AS (
    SELECT g.hub, g.report_date, coalesce(x.dispatched, 0) AS dispatched, coalesce(v.vehicles, 0) AS vehicles,
           CASE WHEN coalesce(v.vehicles, 0) = 0 THEN NULL ELSE coalesce(x.dispatched, 0)::DOUBLE / v.vehicles END AS load
    FROM grid g LEFT JOIN dispatched x USING (hub, report_date) LEFT JOIN vehicles v USING (report_date, hub)
),
w AS (
    SELECT *, avg(load) OVER (PARTITION BY hub ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_load
    FROM daily
)
SELECT report_date, hub, dispatched::BIGINT AS dispatched, vehicles::BIGINT AS vehicles, load, usual_load,
       coalesce(load > 1.25 * usual_load, false) AS overloaded
FROM w WHERE report_date >= DATE '$start'
