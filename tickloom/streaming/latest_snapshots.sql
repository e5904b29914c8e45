SELECT DISTINCT ON (symbol, snapshot_date) symbol, snapshot_date, fetched_at, snapshot_hour,
       close_price, taker_buy_ratio, buy_pressure_level
FROM {intraday_fact}
WHERE snapshot_date IS NOT NULL
ORDER BY fetched_at DESC
