SELECT *,
       row_number() OVER so_far AS record_no,
       list(day_return) OVER so_far AS returns_so_far,
       if(record_no > 7, list_avg(returns_so_far[-8:-2]), NULL) AS mean_return
FROM {day_metrics}
WHERE day_return IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
