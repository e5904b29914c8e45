WITH offer AS (
    SELECT symbol, trade_date AS priced_on, close_price, 'daily' AS origin, fetched_at
    FROM raw_daily
    UNION ALL
    SELECT symbol, snapshot_date, close_price, 'snapshot', fetched_at FROM {distinct_snapshots}
), priced AS (
    SELECT DISTINCT ON (symbol, priced_on) * FROM offer
    WHERE close_price > 0 AND priced_on IS NOT NULL
    ORDER BY origin, fetched_at DESC
), calendar AS (
    SELECT symbol, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS trade_date
    FROM (SELECT symbol, min(priced_on) AS first_day, max(priced_on) AS last_day
          FROM priced GROUP BY symbol)
)
SELECT calendar.symbol, trade_date, close_price,
       if(priced_on = trade_date, origin, 'carried') AS price_source, priced_on
FROM calendar ASOF JOIN priced ON priced.symbol = calendar.symbol AND trade_date >= priced_on
