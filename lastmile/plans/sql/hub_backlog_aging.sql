-- The day's backlog per hub split into age bands of whole days since pickup.
WITH b AS (
    SELECT hub, date_diff('day', CAST(picked_at AS DATE), DATE '$day') AS age
    FROM shipments
    WHERE status IN ('Picked', 'At-Hub', 'Returned-To-Hub') AND picked_at < TIMESTAMP '$day 15:00:00'
      AND last_attempted_at < TIMESTAMP '$day 00:00:00' AND hub IS NOT NULL
)
SELECT hub,
       CASE WHEN age = 0 THEN 'same day' WHEN age = 1 THEN '1 day' WHEN age BETWEEN 2 AND 3 THEN '2-3 days'
            WHEN age BETWEEN 4 AND 7 THEN '4-7 days' WHEN age >= 8 THEN '8+ days' END AS age_band,
       CASE WHEN age = 0 THEN 1 WHEN age = 1 THEN 2 WHEN age BETWEEN 2 AND 3 THEN 3
            WHEN age BETWEEN 4 AND 7 THEN 4 WHEN age >= 8 THEN 5 END::INTEGER AS band_order,
       count(*)::BIGINT AS backlog
FROM b GROUP BY 1, 2, 3
