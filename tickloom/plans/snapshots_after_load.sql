-- The stored and the landed snapshots; of those with equal times, the last fetch's.
SELECT DISTINCT ON (symbol, fetched_at) * EXCLUDE (fetch_id)
FROM (FROM raw_intraday UNION ALL BY NAME FROM {landed_snapshots})
ORDER BY fetch_id DESC NULLS LAST
