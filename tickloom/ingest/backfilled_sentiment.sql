WITH winner AS (
    SELECT DISTINCT ON (item_date) item_date AS trade_date, fng_value, fng_label, fetched_at
    FROM {sentiment_items}
    WHERE fetch_kind = 'backfill' AND item_date IS NOT NULL AND fng_value IS NOT NULL
    ORDER BY fetched_at DESC, fetch_id DESC, place
)
SELECT winner.*,
       if(held.trade_date IS NULL, TIMESTAMP '2025-01-07', held.inserted_at) AS inserted_at,
       if(held.trade_date IS NULL, 'inserted', 'updated') AS merge_action
FROM winner LEFT JOIN raw_sentiment AS held USING (trade_date)
UNION ALL
SELECT *, 'kept' FROM raw_sentiment ANTI JOIN winner USING (trade_date)
