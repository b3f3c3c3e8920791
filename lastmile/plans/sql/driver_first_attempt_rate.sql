-- Per driver and date of first dispatch: first attempts, first-attempt deliveries and the rate label.
WITH r AS (
    SELECT driver, CAST(first_ofd_at AS DATE) AS activity_date,
           count(*) AS first_attempts,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND unable_at IS NULL) AS delivered_first
    FROM (SELECT DISTINCT shipment_id, driver, first_ofd_at, delivered_at, unable_at FROM shipments)
    WHERE driver IS NOT NULL AND first_ofd_at IS NOT NULL AND (delivered_at IS NOT NULL OR unable_at IS NOT NULL)
    GROUP BY 1, 2
)
SELECT driver, activity_date, first_attempts::BIGINT AS first_attempts, delivered_first::BIGINT AS delivered_first,
       CAST(trunc(delivered_first::DOUBLE / first_attempts * 100)::BIGINT AS VARCHAR) || '%' AS first_attempt_pct
FROM r
