-- Distinct shipments changed per hub and hour of change.
SELECT hub, date_trunc('hour', updated_at) AS hour_start, count(DISTINCT shipment_id)::BIGINT AS shipments
FROM shipment_updates
WHERE hub IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
