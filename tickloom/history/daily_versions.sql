WITH fact AS (
    SELECT extracted_at AS run_at, symbol, bar.trade_date,
           open_price AS open_price_usd, high_price AS high_price_usd,
           low_price AS low_price_usd, close_price AS close_price_usd,
           volume::DECIMAL(38, 0) AS volume,
           fng_value AS fear_greed_value, fng_label AS fear_greed_label,
           close_price - open_price AS day_price_change_usd,
           if(open_price <> 0, (close_price - open_price) / open_price, NULL) AS day_return_pct,
           if(low_price <> 0, (high_price - low_price) / low_price, NULL) AS intraday_range_pct,
           bar.fetched_at AS daily_source_fetched_at_utc,
           mood.fetched_at AS fear_greed_source_fetched_at_utc,
           bar.inserted_at AS daily_loaded_at, mood.inserted_at AS fear_greed_loaded_at,
           greatest(bar.inserted_at, mood.inserted_at, TIMESTAMP '1900-01-01') AS record_updated_at
    FROM daily_extracts AS bar
    LEFT JOIN raw_sentiment AS mood
        ON mood.trade_date = bar.trade_date AND (mood.inserted_at > extracted_at) IS NOT TRUE
), sighting AS (SELECT run_at, symbol, trade_date AS day, record_updated_at AS updated_at FROM fact)
SELECT fact.* EXCLUDE (run_at), version_no, valid_from, valid_to, version_id
FROM fact
JOIN {versions_run_by_run} AS opened
    ON (opened.run_at, opened.symbol, opened.day) = (fact.run_at, fact.symbol, fact.trade_date)
