WITH snapshots AS {snapshots_after_load},
rebuilt AS (WITH raw_intraday AS (FROM snapshots) FROM {validated_forecast})
SELECT symbol, prediction_date, rebuilt.day_ahead, rebuilt.predicted_close,
       earlier.validation_status AS previous_status, rebuilt.validation_status,
       rebuilt.actual_realtime_close, rebuilt.actual_fetched_at,
       rebuilt.error_usd, rebuilt.error_pct, rebuilt.direction_match
FROM rebuilt JOIN {validated_forecast} AS earlier USING (symbol, prediction_date)
WHERE rebuilt.actual_fetched_at IS DISTINCT FROM earlier.actual_fetched_at
   OR rebuilt.actual_realtime_close IS DISTINCT FROM earlier.actual_realtime_close
