-- Per hub and due date: shipments due within the snapshot, breached and undelivered ones.
WITH due AS (
    SELECT DISTINCT s.*, s.picked_at + to_hours((
        SELECT min(t.allowed_hours) FROM shippers p JOIN sla_targets t USING (segment) WHERE p.shipper_name = s.customer
    )) AS due_at
    FROM shipments s
    WHERE hub IS NOT NULL AND picked_at IS NOT NULL AND status <> 'Cancelled'
)
SELECT hub, CAST(due_at AS DATE) AS due_date, count(*)::BIGINT AS due,
       (count(*) FILTER (WHERE delivered_at IS NULL OR delivered_at > due_at))::BIGINT AS breached,
       (count(*) FILTER (WHERE delivered_at IS NULL))::BIGINT AS undelivered
FROM due
WHERE due_at <= TIMESTAMP '$snapshot_end'
GROUP BY ALL
