SELECT symbol, snapshot_hour, count(*) AS snapshots, avg(taker_buy_ratio) AS avg_taker_buy_ratio,
       avg(volatility_pct) AS avg_volatility_pct, avg(avg_trade_size) AS avg_trade_size,
       avg((buy_pressure_level = 'strong_buy_pressure')::DOUBLE) AS strong_buy_share,
       avg((buy_pressure_level = 'strong_sell_pressure')::DOUBLE) AS strong_sell_share,
       avg((snapshot_direction = 'up')::DOUBLE) AS up_share
FROM (SELECT DISTINCT * FROM {intraday_fact})
WHERE snapshot_hour IS NOT NULL
GROUP BY ALL
