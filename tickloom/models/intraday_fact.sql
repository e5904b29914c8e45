-- Values pass through a decimal, so that a half on paper is rounded as a half.
SELECT *,
       high_price - low_price AS price_spread_usd,
       round(try_cast(100 * (close_price - open_price) / open_price AS DECIMAL(38, 12)), 4)::DOUBLE
           AS snapshot_return_pct,
       round(try_cast(100 * price_spread_usd / open_price AS DECIMAL(38, 12)), 4)::DOUBLE
           AS volatility_pct,
       round(try_cast(volume_quote / trades AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_trade_size,
       CASE WHEN close_price > open_price THEN 'up'
            WHEN close_price < open_price THEN 'down'
            ELSE 'neutral' END AS snapshot_direction,
       CASE WHEN taker_buy_ratio >= 0.55 THEN 'strong_buy_pressure'
            WHEN taker_buy_ratio >= 0.50 THEN 'moderate_buy_pressure'
            WHEN taker_buy_ratio >= 0.45 THEN 'neutral_or_mild_sell_pressure'
            ELSE 'strong_sell_pressure' END AS buy_pressure_level,
       ifnull(inserted_at, fetched_at) AS record_updated_at
FROM raw_intraday
WHERE fetched_at IS NOT NULL
