WITH bar AS {labelled_returns}, forecast AS {scored_forecasts},
listed AS (
    SELECT trade_date AS day, day_return, fng_value,
           unnest(['symbol', 'date', 'sentiment']) AS panel,
           unnest([symbol, trade_date::VARCHAR, sentiment_label]) AS item
    FROM bar
    UNION ALL BY NAME
    SELECT prediction_date AS day, error_usd, error_pct, direction_match,
           unnest(['symbol', 'date', 'sentiment', 'volatility']) AS panel,
           unnest([
               symbol,
               prediction_date::VARCHAR,
               if(base_fear_greed_label IN
                      ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'),
                  base_fear_greed_label, 'Unknown'),
               CASE WHEN realtime_volatility_pct < 2 THEN 'under_2'
                    WHEN realtime_volatility_pct < 5 THEN '2_to_5'
                    WHEN realtime_volatility_pct < 10 THEN '5_to_10'
                    WHEN realtime_volatility_pct >= 10 THEN '10_and_over'
                    ELSE 'unknown' END
           ]) AS item
    FROM forecast
)
SELECT range_days, panel, item, count(day_return) AS bars, avg(day_return) AS avg_return,
       avg(fng_value) AS avg_fear_greed_value, count(error_pct) AS forecasts,
       avg(abs(error_usd)) AS mean_abs_error_usd, avg(abs(error_pct)) AS mean_abs_error_pct,
       avg(direction_match::DOUBLE) AS direction_hit_rate
FROM (SELECT *, unnest([7, 30, 90]) AS range_days FROM listed)
WHERE (SELECT max(trade_date) FROM raw_daily) - day BETWEEN 0 AND range_days - 1
GROUP BY ALL
