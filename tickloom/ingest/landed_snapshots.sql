SELECT fetch_id, symbol, fetched_at, fetched_at::DATE AS snapshot_date,
       hour(fetched_at)::INTEGER AS snapshot_hour,
       open_price, high_price, low_price, close_price, volume_base, volume_quote, trades,
       taker_buy_volume, taker_buy_quote, taker_buy_ratio, market_cap_usd,
       TIMESTAMP '2025-01-07' AS inserted_at
FROM {exchange_bars} AS bar
JOIN (SELECT DISTINCT ON (fetch_id) * FROM {market_cap_entries} ORDER BY place DESC)
    USING (fetch_id)
WHERE fetch_kind = 'scheduled' AND bar.place = 1 AND market_cap_usd IS NOT NULL
