-- The backlog age bands per hub for every date of the span (brute force: every waiting row against every date).
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d)),
b AS (
    SELECT d.report_date, s.hub, date_diff('day', CAST(s.picked_at AS DATE), d.report_date) AS age
    FROM dates d JOIN shipments s
      ON s.picked_at < CAST(d.report_date AS TIMESTAMP) + INTERVAL 15 HOUR
     AND s.last_attempted_at < CAST(d.report_date AS TIMESTAMP)
    WHERE s.status IN ('Picked', 'At-Hub', 'Returned-To-Hub') AND s.hub IS NOT NULL
)
SELECT report_date, hub,
       CASE WHEN age = 0 THEN 'same day' WHEN age = 1 THEN '1 day' WHEN age BETWEEN 2 AND 3 THEN '2-3 days'
            WHEN age BETWEEN 4 AND 7 THEN '4-7 days' WHEN age >= 8 THEN '8+ days' END AS age_band,
       CASE WHEN age = 0 THEN 1 WHEN age = 1 THEN 2 WHEN age BETWEEN 2 AND 3 THEN 3
            WHEN age BETWEEN 4 AND 7 THEN 4 WHEN age >= 8 THEN 5 END::INTEGER AS band_order,
       count(*)::BIGINT AS backlog
FROM b GROUP BY 1, 2, 3, 4
