SELECT symbol, from_level, to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, from_level) AS share
FROM (
    SELECT symbol, buy_pressure_level AS from_level,
           lead(buy_pressure_level) OVER (PARTITION BY symbol, fetched_at::DATE ORDER BY fetched_at)
               AS to_level
    FROM (SELECT DISTINCT * FROM {intraday_fact})
)
WHERE to_level IS NOT NULL
GROUP BY symbol, from_level, to_level
