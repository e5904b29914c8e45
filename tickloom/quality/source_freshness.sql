WITH newest AS (
    SELECT 'raw_daily' AS source_table, 36 AS late, 72 AS stale, max(fetched_at) AS last_fetched_at
    FROM raw_daily
    UNION ALL SELECT 'raw_sentiment', 36, 72, max(fetched_at) FROM raw_sentiment
    UNION ALL SELECT 'raw_intraday', 12, 24, max(fetched_at) FROM raw_intraday
), checked AS (
    SELECT *, unnest(['2025-01-01 06:00:00', '2025-01-01 18:00:00', '2025-01-02 18:00:00',
                      '2025-01-04 06:00:00'])::TIMESTAMP AS checked_at
    FROM newest
)
SELECT source_table, checked_at, last_fetched_at,
       (epoch_us(checked_at) - epoch_us(last_fetched_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > stale THEN 'error'
            WHEN age_hours > late THEN 'warn' ELSE 'pass' END AS status
FROM checked
