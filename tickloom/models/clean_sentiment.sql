SELECT trade_date, fng_value AS fear_greed_value, fng_label AS fear_greed_label,
       fetched_at AS source_fetched_at_utc, inserted_at AS loaded_at
FROM raw_sentiment
