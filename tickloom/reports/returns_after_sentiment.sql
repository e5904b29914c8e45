SELECT if(fng_label IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'),
          fng_label, 'Unknown') AS sentiment_label,
       days_later, count(*) AS bars, count(DISTINCT bar.trade_date) AS dates,
       avg(later.close_price / bar.close_price - 1) AS avg_change,
       avg((later.close_price < bar.close_price)::DOUBLE) AS down_share,
       dates < 30 AS small_sample
FROM (SELECT *, unnest([1, 3, 7]) AS days_later FROM raw_daily) AS bar
JOIN raw_daily AS later
    ON later.symbol = bar.symbol AND later.trade_date = bar.trade_date + days_later
LEFT JOIN raw_sentiment AS mood ON mood.trade_date = bar.trade_date
WHERE bar.close_price > 0 AND later.close_price > 0
GROUP BY sentiment_label, days_later
