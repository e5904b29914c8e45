SELECT symbol, slot_start,
       count(*) FILTER (is_late) AS late_trades, sum(quantity) FILTER (is_late) AS late_volume,
       first(price ORDER BY traded_at, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity) AS volume_base, count(*) AS trades
FROM {usable_ticks}
GROUP BY symbol, slot_start
HAVING late_trades > 0
