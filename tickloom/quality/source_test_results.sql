WITH outcome (source_table, test_name, column_name, failures) AS (
    VALUES
    ('raw_daily', 'not_null', 'trade_date', (SELECT count(*) - count(trade_date) FROM raw_daily)),
    ('raw_daily', 'not_null', 'fetched_at', (SELECT count(*) - count(fetched_at) FROM raw_daily)),
    ('raw_daily', 'unique', 'trade_date', (SELECT count(*) FROM (
        SELECT 1 FROM raw_daily GROUP BY symbol, trade_date HAVING count(trade_date) > 1))),
    ('raw_sentiment', 'not_null', 'trade_date',
        (SELECT count(*) - count(trade_date) FROM raw_sentiment)),
    ('raw_sentiment', 'unique', 'trade_date', (SELECT count(*) FROM (
        SELECT 1 FROM raw_sentiment GROUP BY trade_date HAVING count(trade_date) > 1))),
    ('raw_sentiment', 'accepted_values', 'fng_label',
        (SELECT count(*) FROM {faulty_sentiment} WHERE label_not_accepted)),
    ('raw_intraday', 'not_null', 'fetched_at',
        (SELECT count(*) - count(fetched_at) FROM raw_intraday)),
    ('raw_intraday', 'not_null', 'snapshot_date',
        (SELECT count(*) - count(snapshot_date) FROM raw_intraday)),
    ('raw_intraday', 'not_null', 'snapshot_hour',
        (SELECT count(*) - count(snapshot_hour) FROM raw_intraday)),
    ('raw_intraday', 'not_null', 'close_price',
        (SELECT count(*) - count(close_price) FROM raw_intraday)),
    ('raw_intraday', 'unique', 'fetched_at', (SELECT count(*) FROM (
        SELECT 1 FROM raw_intraday GROUP BY symbol, fetched_at HAVING count(fetched_at) > 1)))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcome
