SELECT here.symbol, here.trade_date + 1 AS gap_start, later.trade_date AS gap_end,
       (gap_end - gap_start)::INTEGER AS missing_days
FROM raw_daily AS here
ASOF JOIN raw_daily AS later ON later.symbol = here.symbol AND here.trade_date < later.trade_date
WHERE missing_days > 0
