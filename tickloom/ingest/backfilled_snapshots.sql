WITH winner AS (
    SELECT DISTINCT ON (symbol, bar_date) * FROM {exchange_bars}
    WHERE fetch_kind = 'backfill' AND bar_date IS NOT NULL
    ORDER BY fetched_at DESC, fetch_id DESC, place
), cap AS (
    SELECT DISTINCT ON (fetch_id, entry_date) * FROM {market_cap_entries} ORDER BY place DESC
)
SELECT symbol, bar_date AS snapshot_date, winner.fetch_id,
       open_price, high_price, low_price, close_price, volume_base, volume_quote, trades,
       taker_buy_volume, taker_buy_quote, taker_buy_ratio, market_cap_usd
FROM winner LEFT JOIN cap ON cap.fetch_id = winner.fetch_id AND entry_date = bar_date
