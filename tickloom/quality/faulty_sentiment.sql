SELECT trade_date, fng_value, fng_label,
       (fng_value NOT BETWEEN 0 AND 100) IS TRUE AS value_out_of_range,
       (fng_label NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')) IS TRUE
           AS label_not_accepted
FROM raw_sentiment
WHERE value_out_of_range OR label_not_accepted
