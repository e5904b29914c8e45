SELECT prediction_date, count(*) AS forecasts, avg(error_pct) AS mean_error_pct,
       avg(abs(error_pct)) AS mean_abs_error_pct, max(abs(error_pct)) AS max_abs_error_pct,
       avg(realtime_volatility_pct) AS mean_volatility_pct,
       avg(direction_match::DOUBLE) AS direction_hit_rate
FROM {scored_forecasts}
GROUP BY ALL
