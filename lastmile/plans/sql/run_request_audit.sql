-- Each report request classified as run, repeat, unknown hub, missing hub or out of range.
WITH r AS (
    SELECT q.*, q.hub IN (SELECT hub_name FROM hubs WHERE hub_name IS NOT NULL) AS known,
           q.report_date BETWEEN DATE '$start' AND DATE '$end' AS in_range
    FROM run_requests q
),
ranked AS (
    SELECT *, CASE WHEN hub IS NOT NULL AND known AND in_range
                   THEN row_number() OVER (PARTITION BY report_date, hub, (hub IS NOT NULL AND known AND in_range)
                                           ORDER BY requested_at, request_id) END AS pos
    FROM r
)
SELECT request_id, report_date, hub,
       CASE WHEN hub IS NULL THEN 'no_hub' WHEN NOT known THEN 'unknown_hub' WHEN NOT in_range THEN 'out_of_range'
            WHEN pos > 1 THEN 'repeat' ELSE 'run' END AS outcome
FROM ranked
