SELECT seen.symbol, fetched_at, prediction_date, day_ahead,
       round(predicted::DECIMAL(38, 10), 2)::DOUBLE AS predicted_close, close_price AS actual_close,
       round((close_price - predicted)::DECIMAL(38, 10), 2)::DOUBLE AS error_usd,
       round(try_cast(100 * (close_price - predicted) / predicted AS DECIMAL(38, 12)), 4)::DOUBLE
           AS error_pct,
       predicted_direction,
       CASE WHEN close_price > base_close THEN 'up'
            WHEN close_price < base_close THEN 'down'
            WHEN close_price = base_close THEN 'neutral' END AS actual_direction,
       actual_direction = predicted_direction AS direction_match
FROM {distinct_snapshots} AS seen
JOIN {unrounded_forecasts} AS made ON made.symbol = seen.symbol AND prediction_date = snapshot_date
WHERE is_latest AND close_price IS NOT NULL
