-- The reading of every scheduled answer that can be used.
WITH item AS (SELECT * FROM {sentiment_items} WHERE fetch_kind = 'scheduled'),
search AS (
    SELECT fetch_id, min(place) FILTER (item_date = run_date) AS matched,
           min(place) FILTER (item_date IS NULL) AS unreadable
    FROM item
    GROUP BY fetch_id
)
SELECT fetch_id, run_date AS trade_date, fng_value, fng_label, fetched_at,
       matched IS NULL AS is_fallback
FROM item JOIN search USING (fetch_id)
WHERE place = ifnull(matched, 1) AND fng_value IS NOT NULL
  AND (unreadable IS NULL OR unreadable > matched)
