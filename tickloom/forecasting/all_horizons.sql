SELECT symbol, base_date, day_ahead, prediction_date, base_close,
       round(predicted::DECIMAL(38, 10), 2)::DOUBLE AS predicted_close,
       predicted_direction, is_latest
FROM {unrounded_forecasts}
