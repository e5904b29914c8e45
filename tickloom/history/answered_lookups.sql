WITH held AS {daily_versions},
birth AS (SELECT symbol, trade_date, min(valid_from) AS born_at FROM held GROUP BY ALL)
SELECT asked.*,
       CASE WHEN asked.trade_date IS NULL OR as_of IS NULL THEN 'invalid'
            WHEN version_no IS NOT NULL THEN 'found'
            WHEN born_at IS NULL THEN 'unknown_key'
            WHEN as_of < born_at THEN 'not_yet'
            ELSE 'deleted' END AS outcome,
       version_no, close_price_usd, fear_greed_value, valid_from, valid_to
FROM history_lookups AS asked
LEFT JOIN birth USING (symbol, trade_date)
LEFT JOIN held ON held.symbol = asked.symbol AND held.trade_date = asked.trade_date
    AND valid_from <= as_of AND as_of < ifnull(valid_to, TIMESTAMP 'infinity')
