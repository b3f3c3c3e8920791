-- Per hub (NULL included): waiting shipments picked before the cutoff and never attempted.
SELECT hub, count(*)::BIGINT AS waiting_rows, count(DISTINCT shipment_id)::BIGINT AS shipments
FROM shipments
WHERE status IN ('Picked', 'At-Hub', 'Returned-To-Hub') AND picked_at < TIMESTAMP '$day 15:00:00'
  AND last_attempted_at IS NULL
GROUP BY hub
