SELECT made.symbol, day_ahead, count(*) AS forecasts,
       avg(abs(close_price - predicted) / predicted * 100) AS mean_abs_error_pct,
       avg(abs(close_price - base_close) / base_close * 100) AS no_change_error_pct,
       avg((sign(mean_return) = sign(close_price - base_close))::DOUBLE) AS direction_hit_rate
FROM {unrounded_forecasts} AS made
JOIN raw_daily AS came ON came.symbol = made.symbol AND came.trade_date = prediction_date
WHERE close_price > 0 AND base_close > 0 AND predicted > 0
GROUP BY ALL
