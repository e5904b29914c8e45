SELECT seen.symbol, snapshot_date AS trade_date, bar.close_price AS daily_close,
       seen.close_price AS snapshot_close, seen.fetched_at AS snapshot_fetched_at,
       (seen.open_price - bar.open_price) / nullif(bar.open_price, 0) * 100 AS open_diff_pct,
       (seen.close_price - bar.close_price) / nullif(bar.close_price, 0) * 100 AS close_diff_pct,
       CASE WHEN bar.symbol IS NULL THEN 'no_daily_bar'
            WHEN snapshot_close + bar.high_price + bar.low_price IS NULL THEN 'incomplete'
            WHEN snapshot_close < bar.low_price OR snapshot_close > bar.high_price
                THEN 'outside_range'
            ELSE 'consistent' END AS status
FROM {last_snapshot_of_day} AS seen
LEFT JOIN raw_daily AS bar ON bar.symbol = seen.symbol AND bar.trade_date = snapshot_date
