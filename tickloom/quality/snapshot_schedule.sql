WITH polled AS (
    SELECT symbol, fetched_at::DATE AS fetch_date, hour(fetched_at) AS fetch_hour
    FROM {distinct_snapshots}
), calendar AS (
    SELECT symbol, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS fetch_date
    FROM (SELECT symbol, min(fetch_date) AS first_day, max(fetch_date) AS last_day
          FROM polled GROUP BY symbol)
), tally AS (
    SELECT symbol, fetch_date, list(ifnull(fetch_hour, -1)) AS fetch_hours,
           count(DISTINCT fetch_hour) FILTER (fetch_hour IN (0, 4, 8, 12, 16, 20)) AS slots_filled,
           count(*) FILTER (fetch_hour NOT IN (0, 4, 8, 12, 16, 20)) AS off_schedule_snapshots,
           count(fetch_hour) AS snapshots
    FROM calendar LEFT JOIN polled USING (symbol, fetch_date)
    GROUP BY symbol, fetch_date
)
SELECT symbol, fetch_date, slots_filled,
       ifnull(array_to_string([h FOR h IN range(0, 24, 4) IF h NOT IN fetch_hours], ','), '')
           AS missed_hours,
       snapshots - slots_filled - off_schedule_snapshots AS repeat_snapshots, off_schedule_snapshots
FROM tally
