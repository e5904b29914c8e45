SELECT symbol, lag_days, count(*) AS pairs,
       if(pairs >= 3 AND count(DISTINCT fng_value) > 1 AND count(DISTINCT day_return) > 1,
          corr(fng_value, day_return), NULL) AS return_correlation,
       if(pairs >= 3 AND count(DISTINCT fng_value) > 1 AND count(DISTINCT day_range) > 1,
          corr(fng_value, day_range), NULL) AS range_correlation
FROM (SELECT *, unnest([0, 1, 7]) AS lag_days FROM {day_metrics}) AS bar
JOIN raw_sentiment AS mood ON mood.trade_date = bar.trade_date - lag_days
WHERE day_return + day_range + fng_value IS NOT NULL
GROUP BY symbol, lag_days
