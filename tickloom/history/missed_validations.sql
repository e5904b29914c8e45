WITH bars AS (FROM raw_daily), moods AS (FROM raw_sentiment), polls AS (FROM raw_intraday),
last_build AS (
    WITH raw_daily AS (FROM bars WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE),
         raw_sentiment AS (FROM moods WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE),
         raw_intraday AS (FROM polls WHERE (inserted_at > '2025-01-01 01:00:00') IS NOT TRUE)
    FROM {validated_forecast}
)
SELECT symbol, prediction_date, built.day_ahead, built.predicted_close,
       held.validation_status AS history_status, built.validation_status,
       built.actual_realtime_close, built.actual_fetched_at, built.error_usd, built.error_pct,
       built.direction_match
FROM last_build AS built
JOIN {forecast_versions} AS held USING (symbol, prediction_date)
WHERE held.valid_to IS NULL AND held.actual_fetched_at IS DISTINCT FROM built.actual_fetched_at
