SELECT feed, asked_for::DATE AS request_date,
       count(*) AS requests, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (first_try_worked) AS served_at_once,
       count(*) FILTER (NOT first_try_worked AND failures < tries) AS served_after_failures,
       count(*) FILTER (failures = tries) AS unserved,
       count(*) FILTER (failures = tries AND tries > if(feed = 'sentiment', 3, 2)) AS out_of_retries
FROM (
    SELECT feed, symbol, asked_for, count(*) AS tries, count(reason) AS failures,
           first(reason IS NULL ORDER BY fetched_at, fetch_id) AS first_try_worked
    FROM {fetch_attempts} GROUP BY ALL
)
GROUP BY ALL
