-- ``age`` is 0 on the latest date of any symbol.
SELECT *, max(trade_date) OVER () - trade_date AS age FROM {day_metrics}
