WITH bars AS {merged_daily_bars}, moods AS {merged_sentiment}, was AS {validated_forecast},
now AS (WITH raw_daily AS (FROM bars), raw_sentiment AS (FROM moods) FROM {validated_forecast})
SELECT symbol, prediction_date,
       CASE WHEN was.base_date IS NULL THEN 'added'
            WHEN now.base_date IS NULL THEN 'removed'
            WHEN was.base_date != now.base_date THEN 'rebased'
            WHEN was.predicted_close IS DISTINCT FROM now.predicted_close
              OR was.predicted_direction IS DISTINCT FROM now.predicted_direction THEN 'repriced'
            WHEN was.base_fear_greed_value IS DISTINCT FROM now.base_fear_greed_value
              OR was.base_fear_greed_label IS DISTINCT FROM now.base_fear_greed_label
                THEN 'sentiment'
       END AS change_kind,
       was.base_date AS previous_base_date, now.base_date,
       was.predicted_close AS previous_predicted_close, now.predicted_close,
       was.predicted_direction AS previous_predicted_direction, now.predicted_direction,
       was.error_pct AS previous_error_pct, now.error_pct,
       was.base_fear_greed_value AS previous_base_fear_greed_value, now.base_fear_greed_value,
       was.base_fear_greed_label AS previous_base_fear_greed_label, now.base_fear_greed_label
FROM was FULL JOIN now USING (symbol, prediction_date)
WHERE change_kind IS NOT NULL
