WITH made AS (
    SELECT symbol, trade_date + 1 AS trade_date, window_size,
           close_price * (1 + list_avg(returns_so_far[-window_size - 1:-2])) AS predicted
    FROM (SELECT *, unnest([3, 7, 14, 30]) AS window_size FROM {daily_records}
          WHERE record_no >= 31)
), comparable AS (
    SELECT * FROM made QUALIFY min(predicted) OVER (PARTITION BY symbol, trade_date) > 0
), errors AS (
    SELECT symbol, window_size, count(*) AS forecasts,
           avg(abs(close_price - predicted) / predicted * 100 ORDER BY trade_date)
               AS mean_abs_error_pct
    FROM comparable JOIN raw_daily USING (symbol, trade_date)
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY symbol ORDER BY mean_abs_error_pct, window_size) = 1 AS is_best
FROM errors
