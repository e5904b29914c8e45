-- Each scheduled fetch of any feed once, with what it asked for and why it failed, if it did.
SELECT 'daily' AS feed, fetch_id, symbol, fetched_at, run_date::TIMESTAMP AS asked_for,
       CASE WHEN ifnull(len(bars), 0) = 0 THEN 'empty'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM {downloaded_bars}) THEN 'bad_value'
       END AS reason
FROM daily_fetches WHERE fetch_kind = 'scheduled'
UNION
SELECT 'sentiment', fetch_id, NULL, fetched_at, run_date,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
            WHEN json_valid(payload) IS NOT TRUE THEN 'malformed'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM {sentiment_items}) THEN 'empty'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM {scheduled_readings}) THEN 'bad_value'
       END
FROM sentiment_fetches WHERE fetch_kind = 'scheduled'
UNION
SELECT 'snapshot', fetch_id, symbol, fetched_at, date_trunc('hour', fetched_at),
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
            WHEN json_valid(payload) IS NOT TRUE THEN 'malformed'
            WHEN ifnull(json_array_length(payload), 0) = 0 THEN 'empty'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM {exchange_bars} WHERE place = 1)
                THEN 'bad_value'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM {landed_snapshots}) THEN 'no_market_cap'
       END
FROM kline_fetches WHERE fetch_kind = 'scheduled'
