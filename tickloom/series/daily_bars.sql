SELECT symbol, trade_date,
       first(price ORDER BY traded_at, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity) AS volume_base, sum(price * quantity) AS volume_quote, count(*) AS trades,
       sum(bought) AS taker_buy_volume, sum(price * bought) AS taker_buy_quote,
       taker_buy_volume / volume_base AS taker_buy_ratio
FROM {usable_ticks}
GROUP BY symbol, trade_date
