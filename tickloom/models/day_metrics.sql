SELECT *,
       if(open_price <> 0, (close_price - open_price) / open_price, NULL) AS day_return,
       if(low_price <> 0, (high_price - low_price) / low_price, NULL) AS day_range
FROM raw_daily
