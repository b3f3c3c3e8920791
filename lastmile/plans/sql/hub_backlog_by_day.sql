-- Backlog per hub for every date of the span (brute force: every row against every date).
WITH dates AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) t(d))
SELECT d.report_date, s.hub, count(*)::BIGINT AS backlog
FROM dates d JOIN shipments s
  ON s.picked_at < CAST(d.report_date AS TIMESTAMP) + INTERVAL 15 HOUR
 AND s.last_attempted_at < CAST(d.report_date AS TIMESTAMP)
WHERE s.status IN ('Picked', 'At-Hub', 'Returned-To-Hub') AND s.hub IS NOT NULL
GROUP BY d.report_date, s.hub
