WITH newest AS (SELECT DISTINCT ON (symbol) * FROM {distinct_snapshots} ORDER BY fetched_at DESC),
returns AS (SELECT symbol, avg(day_return) AS avg_day_return FROM {day_metrics} GROUP BY symbol),
errors AS (
    SELECT symbol, count(*) AS validated, avg(abs(error_usd)) AS mean_abs_error_usd,
           avg(abs(error_pct)) AS mean_abs_error_pct,
           avg(direction_match::DOUBLE) AS direction_hit_rate
    FROM {validated_forecast}
    WHERE validation_status = 'validated_with_realtime'
    GROUP BY symbol
)
SELECT symbol, close_price AS latest_price, fetched_at AS latest_price_at,
       (SELECT last(fng_value ORDER BY trade_date) FROM raw_sentiment) AS fear_greed_value,
       (SELECT last(fng_label ORDER BY trade_date) FROM raw_sentiment) AS fear_greed_label,
       avg_day_return, ifnull(validated, 0) AS validated_forecasts,
       mean_abs_error_usd, mean_abs_error_pct, direction_hit_rate
FROM newest FULL JOIN returns USING (symbol) LEFT JOIN errors USING (symbol)
