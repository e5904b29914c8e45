SELECT symbol, fetched_at AS silent_from,
       lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS silent_hours,
       if(silent_hours > 24, 'error', 'warn') AS severity
FROM {distinct_snapshots}
QUALIFY silent_hours > 12
