SELECT sentiment_label, count(*) AS bars, count(DISTINCT trade_date) AS dates,
       avg(day_return) AS avg_return, stddev_samp(day_return) AS stddev_return,
       avg(day_range) AS avg_range, avg((day_return > 0)::DOUBLE) AS up_share,
       dates < 30 AS small_sample
FROM {labelled_returns}
GROUP BY sentiment_label
