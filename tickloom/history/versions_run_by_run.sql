-- Steps through the runs in ``sighting (run_at, symbol, day, updated_at)``, which the including
-- statement defines, and gives each version's key, number, opening run and validity.
WITH RECURSIVE run AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no FROM sighting GROUP BY run_at
), state AS (
    SELECT DISTINCT symbol, day, 0::BIGINT AS run_no, 0 AS version_no, NULL::TIMESTAMP AS opened_by,
           NULL::TIMESTAMP AS held, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
    FROM sighting
    UNION ALL
    SELECT symbol, day, next_no, version_no + opens::INTEGER, if(opens, run_at, opened_by),
           if(opens, updated_at, held),
           if(opens, greatest(updated_at, ifnull(valid_to, valid_from)), valid_from),
           CASE WHEN opens THEN NULL
                WHEN is_open AND updated_at IS NULL THEN greatest(run_at, valid_from)
                ELSE valid_to END
    FROM (
        SELECT state.*, run.run_no AS next_no, run.run_at, updated_at,
               version_no > 0 AND valid_to IS NULL AS is_open,
               updated_at IS NOT NULL AND (NOT is_open OR updated_at > held) AS opens
        FROM state
        JOIN run ON run.run_no = state.run_no + 1
        LEFT JOIN sighting USING (run_at, symbol, day)
    )
), ended AS (
    SELECT symbol, day, version_no, opened_by AS run_at, valid_from, max(valid_to) AS deleted_at
    FROM state WHERE version_no > 0 GROUP BY ALL
)
SELECT * EXCLUDE (deleted_at),
       ifnull(deleted_at, lead(valid_from) OVER (PARTITION BY symbol, day ORDER BY version_no))
           AS valid_to,
       md5(concat_ws(chr(31), symbol, day, version_no)) AS version_id
FROM ended
