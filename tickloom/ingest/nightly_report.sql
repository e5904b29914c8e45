WITH asked AS (
    SELECT run_date, symbol, fetch_id IN (SELECT fetch_id FROM {downloaded_bars}) AS succeeded
    FROM daily_fetches WHERE fetch_kind = 'scheduled'
    UNION ALL
    SELECT run_date, NULL, NULL FROM sentiment_fetches WHERE fetch_kind = 'scheduled'
), dates AS (
    SELECT run_date, count(DISTINCT symbol) FILTER (succeeded) AS symbols_loaded,
           count(DISTINCT symbol) - symbols_loaded AS symbols_failed,
           bool_or(symbol IS NULL) AS sentiment_asked
    FROM asked
    GROUP BY run_date
)
SELECT run_date, symbols_loaded, symbols_failed,
       CASE WHEN symbols_loaded = 0 THEN 'not_triggered'
            WHEN merged.merge_action <> 'kept' THEN 'loaded'
            WHEN sentiment_asked THEN 'failed'
            ELSE 'missing' END AS sentiment_status,
       if(symbols_loaded = 0, held.fng_value, merged.fng_value) AS fng_value
FROM dates
LEFT JOIN raw_sentiment AS held ON held.trade_date = run_date
LEFT JOIN {merged_sentiment} AS merged ON merged.trade_date = run_date
