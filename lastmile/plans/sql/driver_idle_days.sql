-- Per driver over the span: active days, idle days between first and last activity, and the longest gap.
WITH a AS (
    SELECT DISTINCT driver, CAST(latest_ofd_at AS DATE) AS day FROM shipments
    WHERE driver IS NOT NULL AND CAST(latest_ofd_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
),
g AS (SELECT driver, day, date_diff('day', lag(day) OVER (PARTITION BY driver ORDER BY day), day) - 1 AS gap FROM a)
SELECT driver, min(day) AS first_active, max(day) AS last_active, count(*)::BIGINT AS active_days,
       coalesce(sum(gap), 0)::BIGINT AS idle_days, coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM g GROUP BY driver
