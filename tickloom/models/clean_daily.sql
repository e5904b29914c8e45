SELECT symbol, trade_date,
       open_price AS open_price_usd, high_price AS high_price_usd,
       low_price AS low_price_usd, close_price AS close_price_usd,
       volume::DECIMAL(38, 0) AS volume,
       fetched_at AS source_fetched_at_utc, inserted_at AS loaded_at
FROM raw_daily
