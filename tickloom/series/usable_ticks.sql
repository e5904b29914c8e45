SELECT DISTINCT *, traded_at::DATE AS trade_date,
       time_bucket(INTERVAL 4 HOUR, traded_at) AS slot_start,
       received_at > slot_start + INTERVAL 8 HOUR AS is_late,
       if(taker_is_buyer, quantity, 0) AS bought
FROM trade_ticks
WHERE price > 0 AND quantity > 0
