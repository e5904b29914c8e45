SELECT symbol, trade_date,
       open_price AS open_price_usd, high_price AS high_price_usd,
       low_price AS low_price_usd, close_price AS close_price_usd,
       volume::DECIMAL(38, 0) AS volume,
       fng_value AS fear_greed_value, fng_label AS fear_greed_label,
       close_price - open_price AS day_price_change_usd,
       day_return AS day_return_pct, day_range AS intraday_range_pct,
       bar.fetched_at AS daily_source_fetched_at_utc,
       mood.fetched_at AS fear_greed_source_fetched_at_utc,
       bar.inserted_at AS daily_loaded_at, mood.inserted_at AS fear_greed_loaded_at,
       greatest(bar.inserted_at, mood.inserted_at, TIMESTAMP '1900-01-01') AS record_updated_at
FROM {day_metrics} AS bar
LEFT JOIN raw_sentiment AS mood USING (trade_date)
