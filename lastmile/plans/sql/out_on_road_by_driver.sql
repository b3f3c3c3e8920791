-- Shipments still out for delivery per driver at the rank-1 dashboard hub.
SELECT s.driver, count(*)::BIGINT AS out_on_road
FROM shipments s JOIN hubs h ON s.hub = h.hub_name AND h.dashboard_rank = 1
WHERE s.status = 'Out-For-Delivery' AND CAST(s.latest_ofd_at AS DATE) = DATE '$day' AND s.driver IS NOT NULL
GROUP BY s.driver
