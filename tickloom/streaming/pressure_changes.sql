SELECT symbol, fetched_at, lag(fetched_at) OVER feed AS previous_fetched_at,
       lag(buy_pressure_level) OVER feed AS from_level, buy_pressure_level AS to_level,
       taker_buy_ratio
FROM (SELECT DISTINCT * FROM {intraday_fact} WHERE taker_buy_ratio IS NOT NULL)
WINDOW feed AS (PARTITION BY symbol ORDER BY fetched_at)
QUALIFY from_level <> to_level
