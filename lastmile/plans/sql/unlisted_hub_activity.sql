-- Hub values (NULL included) matching no hub name exactly, with volume and pickup range.
SELECT s.hub, count(*)::BIGINT AS rows, min(s.picked_at) AS first_picked_at, max(s.picked_at) AS last_picked_at
FROM shipments s
WHERE s.hub IS NULL OR s.hub NOT IN (SELECT hub_name FROM hubs WHERE hub_name IS NOT NULL)
GROUP BY s.hub
