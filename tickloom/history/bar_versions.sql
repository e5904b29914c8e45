WITH sighting AS (
    SELECT *, extracted_at AS run_at, trade_date AS day,
           ifnull(fetched_at, TIMESTAMP '1900-01-01') AS updated_at
    FROM daily_extracts
)
SELECT symbol, trade_date, version_no, open_price, high_price, low_price, close_price, volume,
       updated_at, valid_from, valid_to
FROM sighting JOIN {versions_run_by_run} USING (run_at, symbol, day)
