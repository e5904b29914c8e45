WITH bars AS (FROM raw_daily), moods AS (FROM raw_sentiment), polls AS (FROM raw_intraday),
built AS (
    SELECT *, TIMESTAMP '2024-12-30 01:00:00' AS run_at FROM (
        WITH raw_daily AS (FROM bars WHERE (inserted_at > '2024-12-30 01:00:00') IS NOT TRUE),
             raw_sentiment AS (FROM moods WHERE (inserted_at > '2024-12-30 01:00:00') IS NOT TRUE),
             raw_intraday AS (FROM polls WHERE (inserted_at > '2024-12-30 01:00:00') IS NOT TRUE)
        FROM {validated_forecast}
    )
    UNION ALL
    SELECT *, TIMESTAMP '2024-12-31 01:00:00' AS run_at FROM (
        WITH raw_daily AS (FROM bars WHERE (inserted_at > '2024-12-31 01:00:00') IS NOT TRUE),
             raw_sentiment AS (FROM moods WHERE (inserted_at > '2024-12-31 01:00:00') IS NOT TRUE),
             raw_intraday AS (FROM polls WHERE (inserted_at > '2024-12-31 01:00:00') IS NOT TRUE)
        FROM {validated_forecast}
    )
    UNION ALL
    SELECT *, TIMESTAMP '2025-01-01 01:00:00' AS run_at FROM (
        WITH raw_daily AS (FROM bars WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE),
             raw_sentiment AS (FROM moods WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE),
             raw_intraday AS (FROM polls WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE)
        FROM {validated_forecast}
    )
), sighting AS (
    SELECT *, prediction_date AS day, ifnull(actual_fetched_at, run_at) AS updated_at FROM built
)
SELECT * EXCLUDE (run_at, day, updated_at)
         REPLACE (run_at AS model_created_at, updated_at AS record_updated_at)
FROM sighting JOIN {versions_run_by_run} USING (run_at, symbol, day)
