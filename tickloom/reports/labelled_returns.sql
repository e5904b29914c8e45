SELECT symbol, trade_date, day_return, day_range, fng_value,
       if(fng_label IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'),
          fng_label, 'Unknown') AS sentiment_label
FROM {day_metrics} LEFT JOIN raw_sentiment USING (trade_date)
WHERE day_return IS NOT NULL
