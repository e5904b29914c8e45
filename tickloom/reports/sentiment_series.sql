SELECT trade_date, fng_value AS fear_greed_value, fng_label AS fear_greed_label,
       count(symbol) AS symbols, avg(day_return) AS avg_return, avg(day_range) AS avg_range
FROM raw_sentiment LEFT JOIN {day_metrics} USING (trade_date)
GROUP BY ALL
