SELECT * EXCLUDE (is_due, copies),
       CASE WHEN NOT is_due THEN 'pending' WHEN copies > 0 THEN 'deleted' ELSE 'not_stored' END
           AS outcome,
       if(is_due, copies, 0) AS rows_deleted
FROM (
    SELECT *, purged_at <= TIMESTAMP '2025-01-01 01:00:00' AS is_due,
           (SELECT count(*) FROM raw_intraday AS held
            WHERE held.symbol = request.symbol AND held.fetched_at = request.fetched_at) AS copies
    FROM snapshot_purges AS request
)
