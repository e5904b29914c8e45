WITH bars AS {merged_daily_bars}, moods AS {merged_sentiment}, snapshots AS {snapshots_after_load}
SELECT * REPLACE (
    TIMESTAMP '2025-01-07 01:00:00' AS model_created_at,
    ifnull(actual_fetched_at, TIMESTAMP '2025-01-07 01:00:00') AS record_updated_at
)
FROM (
    WITH raw_daily AS (FROM bars), raw_sentiment AS (FROM moods), raw_intraday AS (FROM snapshots)
    FROM {validated_forecast}
)
