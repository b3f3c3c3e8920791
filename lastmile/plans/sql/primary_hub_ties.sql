-- Drivers whose primary hub is decided by a tie between hubs.
WITH per_driver AS (
    SELECT driver, hub, count(delivered_at) AS deliveries FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) = DATE '$day' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY driver, hub
),
best AS (SELECT driver, max(deliveries) AS m FROM per_driver GROUP BY driver),
tied AS (
    SELECT p.driver, list_sort(list(p.hub)) AS tied_hubs, max(p.deliveries) AS deliveries
    FROM per_driver p JOIN best b ON p.driver = b.driver AND p.deliveries = b.m
    GROUP BY p.driver HAVING count(*) >= 2
)
SELECT driver, tied_hubs, deliveries::BIGINT AS deliveries, tied_hubs[1] AS chosen_hub FROM tied
