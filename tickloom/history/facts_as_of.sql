SELECT symbol, trade_date, version_no, close_price_usd, volume, fear_greed_value, fear_greed_label,
       day_return_pct, valid_from, valid_to
FROM {daily_versions}
WHERE valid_from <= '2024-12-29 12:00:00' AND ifnull(valid_to > '2024-12-29 12:00:00', true)
