SELECT DISTINCT * FROM raw_intraday WHERE fetched_at IS NOT NULL
