SELECT symbol, trade_date AS base_date, day_ahead, trade_date + day_ahead AS prediction_date,
       close_price AS base_close, day_range, volume, mean_return,
       close_price * (1 + mean_return) ** day_ahead AS predicted,
       CASE WHEN mean_return > 0 THEN 'up' WHEN mean_return < 0 THEN 'down' ELSE 'neutral' END
           AS predicted_direction,
       trade_date = max(trade_date) OVER (PARTITION BY symbol, trade_date + day_ahead) AS is_latest
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS day_ahead FROM {daily_records} WHERE record_no >= 8)
