WITH filled AS {backfilled_daily_bars}, moods AS {backfilled_sentiment},
bars AS (
    FROM filled UNION ALL BY NAME FROM raw_daily ANTI JOIN filled USING (symbol, trade_date)
), finished AS (
    SELECT *, snapshot_date + TIME '23:59:59' AS fetched_at, 23 AS snapshot_hour
    FROM {backfilled_snapshots}
), appended AS (
    FROM finished ANTI JOIN raw_intraday USING (symbol, fetched_at)
), snapshots AS (
    FROM raw_intraday UNION ALL BY NAME FROM appended
), rebuilt AS (
    WITH raw_daily AS (FROM bars), raw_sentiment AS (FROM moods), raw_intraday AS (FROM snapshots)
    FROM {validated_forecast}
)
SELECT rebuilt.* REPLACE (
           TIMESTAMP '2025-01-07 01:00:00' AS model_created_at,
           ifnull(rebuilt.actual_fetched_at, TIMESTAMP '2025-01-07 01:00:00') AS record_updated_at
       ),
       CASE WHEN appended.symbol IS NOT NULL THEN 'backfill'
            WHEN rebuilt.actual_fetched_at IS NOT NULL THEN 'poll' END AS actual_source,
       earlier.validation_status AS previous_status
FROM rebuilt
LEFT JOIN {validated_forecast} AS earlier USING (symbol, prediction_date)
LEFT JOIN appended
    ON appended.symbol = rebuilt.symbol AND appended.fetched_at = rebuilt.actual_fetched_at
