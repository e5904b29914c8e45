SELECT symbol, prediction_date, count(*)::INTEGER AS forecasts,
       min(base_date) AS first_base_date, first(predicted ORDER BY base_date) AS first_forecast,
       max(base_date) AS last_base_date, last(predicted ORDER BY base_date) AS last_forecast,
       min(predicted) AS lowest_forecast, max(predicted) AS highest_forecast,
       (count(*) FILTER (predicted_direction <> direction_before))::INTEGER AS direction_flips
FROM (
    SELECT *,
           lag(predicted_direction) OVER (PARTITION BY symbol, prediction_date ORDER BY base_date)
                  AS direction_before
    FROM {unrounded_forecasts}
)
GROUP BY symbol, prediction_date
