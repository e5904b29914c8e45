WITH polled AS (
    SELECT DISTINCT ON (symbol, fetched_at) *
    FROM (FROM raw_intraday UNION ALL BY NAME FROM {landed_snapshots})
    WHERE fetched_at IS NOT NULL
    ORDER BY fetch_id DESC NULLS LAST
), seen AS (
    SELECT symbol, snapshot_date AS prediction_date,
           last(fetch_id ORDER BY fetched_at) AS actual_fetch_id, count(*) AS snapshots
    FROM polled GROUP BY ALL
)
SELECT * REPLACE (
    TIMESTAMP '2025-01-07 01:00:00' AS model_created_at,
    ifnull(actual_fetched_at, TIMESTAMP '2025-01-07 01:00:00') AS record_updated_at,
    ifnull(snapshots, 0) AS snapshots
)
FROM (WITH raw_intraday AS (FROM polled) FROM {validated_forecast})
LEFT JOIN seen USING (symbol, prediction_date)
