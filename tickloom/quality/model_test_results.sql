WITH bars AS {clean_daily}, moods AS {clean_sentiment}, daily AS {daily_fact},
intraday AS {intraday_fact}, forecast AS {validated_forecast},
outcome (model, test_name, column_name, failures) AS (
    VALUES
    ('clean_daily', 'not_null', 'trade_date', (SELECT count(*) - count(trade_date) FROM bars)),
    ('clean_daily', 'unique', 'trade_date', (SELECT count(*) FROM (
        SELECT 1 FROM bars GROUP BY symbol, trade_date HAVING count(trade_date) > 1))),
    ('clean_daily', 'not_null', 'close_price_usd',
        (SELECT count(*) - count(close_price_usd) FROM bars)),
    ('clean_daily', 'price_consistency', 'prices', (SELECT count(*) FROM {impossible_bars})),
    ('clean_sentiment', 'not_null', 'trade_date', (SELECT count(*) - count(trade_date) FROM moods)),
    ('clean_sentiment', 'unique', 'trade_date', (SELECT count(*) FROM (
        SELECT 1 FROM moods GROUP BY trade_date HAVING count(trade_date) > 1))),
    ('clean_sentiment', 'accepted_values', 'fear_greed_label',
        (SELECT count(*) FROM {faulty_sentiment} WHERE label_not_accepted)),
    ('clean_sentiment', 'value_range', 'fear_greed_value',
        (SELECT count(*) FROM {faulty_sentiment} WHERE value_out_of_range)),
    ('daily_fact', 'not_null', 'trade_date', (SELECT count(*) - count(trade_date) FROM daily)),
    ('daily_fact', 'unique', 'trade_date', (SELECT count(*) FROM (
        SELECT 1 FROM daily GROUP BY symbol, trade_date HAVING count(trade_date) > 1))),
    ('daily_fact', 'not_null', 'record_updated_at',
        (SELECT count(*) - count(record_updated_at) FROM daily)),
    ('daily_fact', 'accepted_values', 'fear_greed_label', (
        SELECT count(*) FROM daily JOIN {faulty_sentiment} USING (trade_date)
        WHERE label_not_accepted)),
    ('intraday_fact', 'not_null', 'fetched_at',
        (SELECT count(*) - count(fetched_at) FROM intraday)),
    ('intraday_fact', 'unique', 'fetched_at', (SELECT count(*) FROM (
        SELECT 1 FROM intraday GROUP BY symbol, fetched_at HAVING count(fetched_at) > 1))),
    ('intraday_fact', 'not_null', 'snapshot_date',
        (SELECT count(*) - count(snapshot_date) FROM intraday)),
    ('intraday_fact', 'not_null', 'close_price',
        (SELECT count(*) - count(close_price) FROM intraday)),
    ('intraday_fact', 'not_null', 'record_updated_at',
        (SELECT count(*) - count(record_updated_at) FROM intraday)),
    ('forecast', 'not_null', 'prediction_date',
        (SELECT count(*) - count(prediction_date) FROM forecast)),
    ('forecast', 'unique', 'prediction_date', (SELECT count(*) FROM (
        SELECT 1 FROM forecast GROUP BY symbol, prediction_date
        HAVING count(prediction_date) > 1))),
    ('forecast', 'not_null', 'predicted_close',
        (SELECT count(*) - count(predicted_close) FROM forecast)),
    ('forecast', 'not_null', 'model_name', (SELECT count(*) - count(model_name) FROM forecast)),
    ('forecast', 'not_null', 'record_updated_at',
        (SELECT count(*) - count(record_updated_at) FROM forecast))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcome
