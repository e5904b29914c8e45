SELECT symbol, trade_date, close_price,
       close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1
           AS change_vs_previous,
       close_price / first(close_price) OVER (PARTITION BY symbol, age < 30 ORDER BY trade_date) - 1
           AS change_since_start,
       age < 7 AS in_last_7_days
FROM {aged_days}
WHERE close_price > 0
QUALIFY age < 30
