-- Per driver and date: dispatched, delivered and failed rows and the hubs worked.
WITH events AS (
    SELECT driver, hub, CAST(latest_ofd_at AS DATE) AS d, 'dispatched' AS k FROM shipments WHERE latest_ofd_at IS NOT NULL
    UNION ALL
    SELECT driver, hub, CAST(delivered_at AS DATE), 'delivered' FROM shipments WHERE status = 'Delivered' AND delivered_at IS NOT NULL
    UNION ALL
    SELECT driver, hub, CAST(unable_at AS DATE), 'unable' FROM shipments WHERE unable_at IS NOT NULL
)
SELECT driver, d AS activity_date,
       count(*) FILTER (WHERE k = 'dispatched')::BIGINT AS dispatched,
       count(*) FILTER (WHERE k = 'delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE k = 'unable')::BIGINT AS unable,
       coalesce(list_sort(list_distinct(list(hub) FILTER (WHERE hub IS NOT NULL))), []) AS hubs
FROM events WHERE driver IS NOT NULL
GROUP BY driver, d
