WITH extent (model, materialized, row_count, symbol_count, first_date, last_date) AS (
    SELECT 'clean_daily', 'view', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date)
    FROM {clean_daily}
    UNION ALL
    SELECT 'clean_sentiment', 'view', count(*), NULL, min(trade_date), max(trade_date)
    FROM {clean_sentiment}
    UNION ALL
    SELECT 'daily_fact', 'table', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date)
    FROM {daily_fact}
    UNION ALL
    SELECT 'intraday_fact', 'table', count(*), count(DISTINCT symbol),
           min(snapshot_date), max(snapshot_date)
    FROM {intraday_fact}
    UNION ALL
    SELECT 'forecast', 'table', count(*), count(DISTINCT symbol),
           min(prediction_date), max(prediction_date)
    FROM {validated_forecast}
), tested AS (
    SELECT model, count(*) FILTER (failures > 0) AS failed_tests
    FROM {model_test_results} GROUP BY model
)
SELECT * FROM extent JOIN tested USING (model)
