-- Shipments carried on two or more rows, and whether all their rows are identical.
WITH versions AS (SELECT shipment_id, count(*) AS n FROM (SELECT DISTINCT * FROM shipments) GROUP BY shipment_id)
SELECT s.shipment_id, count(*)::BIGINT AS copies, max(v.n) = 1 AS identical
FROM shipments s JOIN versions v USING (shipment_id)
GROUP BY s.shipment_id HAVING count(*) >= 2
