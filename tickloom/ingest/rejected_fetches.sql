WITH attempt AS {fetch_attempts}
SELECT feed, fetch_id, symbol, fetched_at, reason,
       EXISTS (
           FROM attempt AS retry
           WHERE retry.reason IS NULL AND retry.fetched_at > failed.fetched_at
             AND retry.feed = failed.feed AND retry.asked_for = failed.asked_for
             AND retry.symbol IS NOT DISTINCT FROM failed.symbol
       ) AS recovered
FROM attempt AS failed
WHERE reason IS NOT NULL
