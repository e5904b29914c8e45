WITH winner AS (
    SELECT DISTINCT ON (symbol, run_date) symbol, run_date AS trade_date,
           open_price, high_price, low_price, close_price, volume, fetched_at
    FROM {downloaded_bars}
    WHERE fetch_kind = 'scheduled'
    ORDER BY fetched_at DESC, fetch_id DESC, place
)
SELECT winner.*,
       if(held.symbol IS NULL, TIMESTAMP '2025-01-07', held.inserted_at) AS inserted_at,
       if(held.symbol IS NULL, 'inserted', 'updated') AS merge_action
FROM winner LEFT JOIN raw_daily AS held USING (symbol, trade_date)
UNION ALL
SELECT *, 'kept' FROM raw_daily ANTI JOIN winner USING (symbol, trade_date)
