SELECT symbol, chart_date, close_price AS daily_close, predicted_close, actual_realtime_close,
       day_ahead, validation_status
FROM (SELECT *, trade_date AS chart_date FROM raw_daily)
FULL JOIN (SELECT *, prediction_date AS chart_date FROM {validated_forecast})
    USING (symbol, chart_date)
WHERE chart_date > (SELECT max(trade_date) - 90 FROM raw_daily)
