SELECT symbol, fetched_at, snapshot_date, snapshot_hour, close_price, copies,
       fetched_at IS NOT NULL AND sum(copies) OVER (PARTITION BY symbol, fetched_at) > 1
           AS duplicate_key,
       concat_ws(',', if(fetched_at IS NULL, 'fetched_at', NULL),
                 if(snapshot_date IS NULL, 'snapshot_date', NULL),
                 if(snapshot_hour IS NULL, 'snapshot_hour', NULL),
                 if(close_price IS NULL, 'close_price', NULL)) AS missing_columns
FROM (SELECT *, count(*) AS copies FROM raw_intraday GROUP BY ALL)
QUALIFY duplicate_key OR missing_columns <> ''
