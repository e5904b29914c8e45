SELECT if(base_fear_greed_label IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'),
          base_fear_greed_label, 'Unknown') AS sentiment_label,
       buy_pressure_level, count(*) AS forecasts, avg(error_pct) AS mean_error_pct,
       avg(abs(error_pct)) AS mean_abs_error_pct, avg(direction_match::DOUBLE) AS direction_hit_rate
FROM {scored_forecasts}
GROUP BY ALL
