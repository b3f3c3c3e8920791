WITH activity AS (
  SELECT DISTINCT driver, shipment_id, kind, moment
  FROM (
    SELECT driver, shipment_id, 'out' AS kind, latest_ofd_at AS moment FROM shipment_updates
    UNION ALL SELECT driver, shipment_id, 'delivered', delivered_at FROM shipment_updates
    UNION ALL SELECT driver, shipment_id, 'unable', unable_at FROM shipment_updates
  ) WHERE driver IS NOT NULL AND moment IS NOT NULL
), gaps AS (
  SELECT *, lag(moment) OVER (PARTITION BY driver ORDER BY moment, kind, shipment_id) AS before FROM activity
), numbered AS (
  SELECT *, count_if(before IS NULL OR moment >= before + INTERVAL 4 HOUR) OVER (PARTITION BY driver ORDER BY moment, kind, shipment_id) AS session
  FROM gaps
)
SELECT driver, min(moment) AS session_start, max(moment) AS session_end, count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT shipment_id) FILTER (kind = 'delivered') AS delivered,
       count(DISTINCT shipment_id) FILTER (kind = 'unable') AS unable
FROM numbered GROUP BY driver, session
