SELECT CASE WHEN realtime_volatility_pct < 2 THEN 'under_2'
            WHEN realtime_volatility_pct < 5 THEN '2_to_5'
            WHEN realtime_volatility_pct < 10 THEN '5_to_10'
            WHEN realtime_volatility_pct >= 10 THEN '10_and_over'
            ELSE 'unknown' END AS volatility_band,
       count(*) AS forecasts, count(DISTINCT symbol) AS symbols,
       avg(abs(error_pct)) AS mean_abs_error_pct, avg(direction_match::DOUBLE) AS direction_hit_rate
FROM {scored_forecasts}
GROUP BY ALL
