WITH newest AS (
    SELECT 'raw_daily' AS source_table, symbol, 36 AS late, 72 AS stale,
           max(fetched_at) AS last_fetched_at
    FROM raw_daily GROUP BY symbol
    UNION ALL
    SELECT 'raw_intraday', symbol, 12, 24, max(fetched_at) FROM raw_intraday GROUP BY symbol
)
SELECT source_table, symbol, last_fetched_at,
       (epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(last_fetched_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > stale THEN 'error'
            WHEN age_hours > late THEN 'warn' ELSE 'pass' END AS status
FROM newest
