SELECT symbol,
       count(day_return) FILTER (age < 7) AS days_7,
       avg(day_return) FILTER (age < 7) AS avg_return_7,
       count(day_return) FILTER (age < 30) AS days_30,
       avg(day_return) FILTER (age < 30) AS avg_return_30,
       count(day_return) FILTER (age < 90) AS days_90,
       avg(day_return) FILTER (age < 90) AS avg_return_90
FROM {aged_days}
GROUP BY symbol
