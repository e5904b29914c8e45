SELECT symbol, trade_date, version_no,
       (open_price IS DISTINCT FROM open_price_usd)::INTEGER
           + (high_price IS DISTINCT FROM high_price_usd)::INTEGER
           + (low_price IS DISTINCT FROM low_price_usd)::INTEGER
           + (close_price IS DISTINCT FROM close_price_usd)::INTEGER
           + (latest.volume IS DISTINCT FROM held.volume)::INTEGER AS fields_changed,
       close_price_usd AS history_close, close_price AS current_close,
       held.volume::BIGINT AS history_volume, latest.volume AS current_volume,
       fetched_at AS current_fetched_at
FROM daily_extracts AS latest JOIN {daily_versions} AS held USING (symbol, trade_date)
WHERE extracted_at = (SELECT max(extracted_at) FROM daily_extracts)
  AND valid_to IS NULL AND fields_changed > 0
