-- Waiting shipments per hub before the day's 15:00 cutoff, not attempted since the previous day.
SELECT hub, count(*)::BIGINT AS backlog
FROM shipments
WHERE status IN ('Picked', 'At-Hub', 'Returned-To-Hub')
  AND picked_at < TIMESTAMP '$day 15:00:00'
  AND last_attempted_at < TIMESTAMP '$day 00:00:00'
  AND hub IS NOT NULL
GROUP BY hub
