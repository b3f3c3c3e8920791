-- Drivers per primary hub for every date of the span.
WITH per_driver AS (
    SELECT CAST(latest_ofd_at AS DATE) AS report_date, driver, hub, count(delivered_at) AS n
    FROM shipments
    WHERE CAST(latest_ofd_at AS DATE) BETWEEN DATE '$start' AND DATE '$end' AND driver IS NOT NULL AND hub IS NOT NULL
    GROUP BY 1, 2, 3
),
primary_hub AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date, driver ORDER BY n DESC, hub) AS rn FROM per_driver
    ) WHERE rn = 1
)
SELECT report_date, hub, count(*)::BIGINT AS vehicles FROM primary_hub GROUP BY report_date, hub
