SELECT symbol, trade_date,
       list_reduce(returns_so_far, lambda smoothed, latest: 0.25 * latest + 0.75 * smoothed)
           AS smoothed_return,
       trade_date + 1 AS prediction_date, close_price * (1 + smoothed_return) AS predicted_close
FROM {daily_records}
