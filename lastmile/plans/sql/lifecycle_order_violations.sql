-- Distinct rows whose lifecycle times run backwards, with the rules that fire.
WITH d AS (SELECT DISTINCT * FROM shipments),
v AS (
    SELECT shipment_id, list_sort(list_filter([
        CASE WHEN first_ofd_at < picked_at THEN 'ofd_before_pickup' END,
        CASE WHEN latest_ofd_at < first_ofd_at THEN 'latest_before_first' END,
        CASE WHEN delivered_at < picked_at THEN 'delivered_before_pickup' END,
        CASE WHEN returned_at < picked_at THEN 'returned_before_pickup' END,
        CASE WHEN last_attempted_at < picked_at THEN 'attempt_before_pickup' END
    ], lambda x: x IS NOT NULL)) AS violations
    FROM d
)
SELECT shipment_id, violations FROM v WHERE len(violations) > 0
