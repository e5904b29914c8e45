WITH sighting AS (
    SELECT *
    FROM (
        SELECT DISTINCT *, unnest(generate_series(TIMESTAMP '2024-12-27 01:00:00',
                                                  TIMESTAMP '2025-01-01 01:00:00',
                                                  INTERVAL 1 DAY)) AS run_at
        FROM {intraday_fact}
    ) AS fact
    WHERE record_updated_at <= run_at AND NOT EXISTS (
        FROM snapshot_purges AS purge
        WHERE purge.symbol = fact.symbol AND purge.fetched_at = fact.fetched_at
          AND purged_at <= run_at
    )
)
SELECT * EXCLUDE (run_at), min(run_at) AS first_seen_at, record_updated_at AS valid_from,
       nullif(max(run_at), TIMESTAMP '2025-01-01 01:00:00') + INTERVAL 1 DAY AS valid_to,
       md5(concat_ws(chr(31), symbol, fetched_at, 1)) AS version_id
FROM sighting
GROUP BY ALL
