WITH winner AS (
    SELECT DISTINCT ON (trade_date) * FROM {scheduled_readings}
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT trade_date, winner.fng_value, winner.fng_label, winner.fetched_at,
       if(held.trade_date IS NULL, TIMESTAMP '2025-01-07', held.inserted_at) AS inserted_at,
       is_fallback, if(held.trade_date IS NULL, 'inserted', 'updated') AS merge_action
FROM winner LEFT JOIN raw_sentiment AS held USING (trade_date)
UNION ALL
SELECT *, NULL, 'kept' FROM raw_sentiment ANTI JOIN winner USING (trade_date)
