WITH run AS (
    SELECT extracted_at AS run_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_at
    FROM daily_extracts GROUP BY extracted_at
), sighting AS (
    SELECT extracted_at AS run_at, symbol, bar.trade_date AS day,
           greatest(bar.inserted_at, mood.inserted_at, TIMESTAMP '1900-01-01') AS updated_at,
           lag(extracted_at) OVER (PARTITION BY symbol, bar.trade_date ORDER BY extracted_at)
               AS last_seen_at
    FROM daily_extracts AS bar
    LEFT JOIN raw_sentiment AS mood
        ON mood.trade_date = bar.trade_date AND (mood.inserted_at > extracted_at) IS NOT TRUE
), opened AS {versions_run_by_run}
SELECT run.run_at,
       count(*) FILTER (last_seen_at IS NULL) AS new_keys,
       count(*) FILTER (last_seen_at = previous_at AND version_no IS NOT NULL) AS changed_keys,
       count(*) FILTER (version_no IS NULL) AS unchanged_keys,
       count(*) FILTER (last_seen_at < previous_at) AS returned_keys,
       (SELECT count(*) FROM (
            SELECT symbol, trade_date FROM daily_extracts WHERE extracted_at = previous_at
            EXCEPT SELECT symbol, trade_date FROM daily_extracts WHERE extracted_at = run.run_at
       )) AS deleted_keys,
       count(*) AS open_versions,
       (SELECT count(*) FROM opened AS so_far WHERE so_far.run_at <= run.run_at) AS total_versions
FROM run JOIN sighting USING (run_at) LEFT JOIN opened USING (run_at, symbol, day)
GROUP BY run.run_at, previous_at
