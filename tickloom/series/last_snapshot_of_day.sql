SELECT *, count(*) OVER whole_day AS snapshots
FROM {distinct_snapshots}
WHERE snapshot_date IS NOT NULL
WINDOW whole_day AS (PARTITION BY symbol, snapshot_date)
QUALIFY fetched_at = max(fetched_at) OVER whole_day
