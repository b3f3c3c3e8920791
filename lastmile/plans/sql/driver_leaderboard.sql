-- Top ten drivers by deliveries on one day, per hub.
WITH d AS (
    SELECT hub, driver, count(*) AS delivered FROM shipments
    WHERE status = 'Delivered' AND CAST(delivered_at AS DATE) = DATE '$day' AND hub IS NOT NULL AND driver IS NOT NULL
    GROUP BY hub, driver
)
SELECT hub, rank::INTEGER AS rank, driver, delivered::BIGINT AS delivered FROM (
    SELECT *, row_number() OVER (PARTITION BY hub ORDER BY delivered DESC, driver) AS rank FROM d
) WHERE rank <= 10
