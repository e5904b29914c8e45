SELECT symbol, fetched_at,
       lag(fetched_at, 1, fetched_at::DATE::TIMESTAMP) OVER same_day AS interval_start,
       volume_base - lag(volume_base, 1, 0) OVER same_day AS interval_volume,
       trades - lag(trades, 1, 0) OVER same_day AS interval_trades,
       taker_buy_volume - lag(taker_buy_volume, 1, 0) OVER same_day AS interval_taker_volume,
       if(interval_volume > 0, interval_taker_volume / interval_volume, NULL)
           AS interval_taker_ratio,
       close_price / nullif(lag(close_price, 1, open_price) OVER same_day, 0) - 1
           AS interval_return,
       (interval_volume < 0) IS TRUE AS volume_fell
FROM {distinct_snapshots}
WINDOW same_day AS (PARTITION BY symbol, fetched_at::DATE ORDER BY fetched_at)
