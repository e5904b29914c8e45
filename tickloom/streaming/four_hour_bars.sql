SELECT symbol, slot_start,
       first(price ORDER BY traded_at, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity) AS volume_base, count(*) AS trades, sum(bought) AS taker_buy_volume
FROM {usable_ticks}
WHERE NOT is_late
GROUP BY symbol, slot_start
