SELECT symbol, trade_date, open_price, high_price, low_price, close_price,
       (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) IS TRUE
           AS non_positive,
       (high_price < open_price OR high_price < low_price OR high_price < close_price) IS TRUE
           AS high_too_low,
       (low_price > open_price OR low_price > high_price OR low_price > close_price) IS TRUE
           AS low_too_high
FROM raw_daily
WHERE non_positive OR high_too_low OR low_too_high
