WITH closing AS (
    SELECT DISTINCT ON (symbol, snapshot_date) * FROM {intraday_fact} ORDER BY fetched_at DESC
)
SELECT made.symbol, prediction_date, day_ahead, base_date,
       round(made.base_close::DECIMAL(38, 10), 2)::DOUBLE AS base_close,
       round(predicted::DECIMAL(38, 10), 2)::DOUBLE AS predicted_close,
       round(close_price::DECIMAL(38, 10), 2)::DOUBLE AS actual_realtime_close,
       closing.fetched_at AS actual_fetched_at, snapshot_hour AS actual_snapshot_hour,
       round((close_price - predicted)::DECIMAL(38, 10), 2)::DOUBLE AS error_usd,
       round(try_cast(100 * (close_price - predicted) / predicted AS DECIMAL(38, 12)), 4)::DOUBLE
           AS error_pct,
       predicted_direction,
       CASE WHEN close_price > made.base_close THEN 'up'
            WHEN close_price < made.base_close THEN 'down'
            WHEN close_price = made.base_close THEN 'neutral' END AS actual_direction,
       actual_direction = predicted_direction AS direction_match,
       round((100 * mean_return)::DECIMAL(38, 12), 4)::DOUBLE AS avg_return_7d_pct,
       fng_value AS base_fear_greed_value, fng_label AS base_fear_greed_label,
       day_range AS base_intraday_range_pct, volume::DECIMAL(38, 0) AS base_volume,
       volatility_pct AS realtime_volatility_pct, buy_pressure_level, taker_buy_ratio,
       if(close_price IS NULL, 'forecast_only', 'validated_with_realtime') AS validation_status,
       'rolling_7_record_avg_return_multi_day_forecast' AS model_name,
       TIMESTAMP '2025-01-01 01:00:00' AS model_created_at,
       ifnull(actual_fetched_at, model_created_at) AS record_updated_at
FROM {unrounded_forecasts} AS made
LEFT JOIN raw_sentiment ON trade_date = base_date
LEFT JOIN closing ON closing.symbol = made.symbol AND snapshot_date = prediction_date
WHERE is_latest
