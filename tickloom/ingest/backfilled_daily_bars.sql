WITH winner AS (
    SELECT DISTINCT ON (symbol, bar_date) symbol, bar_date AS trade_date,
           open_price, high_price, low_price, close_price, volume, fetched_at
    FROM {downloaded_bars}
    WHERE fetch_kind = 'backfill' AND run_date <= bar_date AND bar_date < end_date
    ORDER BY fetched_at DESC, fetch_id DESC, place
)
SELECT winner.*,
       if(held.symbol IS NULL, TIMESTAMP '2025-01-07', held.inserted_at) AS inserted_at,
       if(held.symbol IS NULL, 'inserted', 'updated') AS merge_action,
       held.close_price AS previous_close
FROM winner LEFT JOIN raw_daily AS held USING (symbol, trade_date)
