WITH daily AS (
    SELECT symbol, count(*) FILTER (
               fetched_at IS NULL OR bar.close_price IS NULL OR non_positive IS NOT NULL) AS bad
    FROM raw_daily AS bar LEFT JOIN {impossible_bars} USING (symbol, trade_date)
    GROUP BY symbol
), intraday AS (
    SELECT symbol, count(*) FILTER (
               fetched_at IS NULL OR snapshot_date IS NULL OR snapshot_hour IS NULL
               OR close_price IS NULL OR copies > 1) AS bad
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, fetched_at) AS copies FROM raw_intraday)
    GROUP BY symbol
), forecast AS (SELECT symbol, count(*) AS made FROM {validated_forecast} GROUP BY symbol)
SELECT symbol, ifnull(daily.bad, 0) AS bad_daily_rows, ifnull(intraday.bad, 0) AS bad_snapshot_rows,
       CASE WHEN daily.bad = 0 THEN 'published' WHEN daily.bad > 0 THEN 'blocked'
            ELSE 'absent' END AS daily_status,
       CASE WHEN intraday.bad = 0 THEN 'published' WHEN intraday.bad > 0 THEN 'blocked'
            ELSE 'absent' END AS intraday_status,
       CASE WHEN daily_status = 'absent' THEN 'absent'
            WHEN 'blocked' IN (daily_status, intraday_status) THEN 'blocked'
            ELSE 'published' END AS forecast_status,
       if(forecast_status = 'published', ifnull(made, 0), 0) AS forecast_rows
FROM daily FULL JOIN intraday USING (symbol) LEFT JOIN forecast USING (symbol)
