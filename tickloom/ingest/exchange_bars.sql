-- Every sound bar of every successful exchange answer, with its place in the list.
WITH listed AS (
    SELECT DISTINCT *, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS bars
    FROM kline_fetches
    WHERE http_status = 200
), numbered AS (
    SELECT *, [try_cast(bar ->> i AS DECIMAL(38, 12)) FOR i IN range(1, 11)] AS number
    FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place FROM listed)
)
SELECT fetch_id, symbol, fetch_kind, fetched_at, place,
       epoch_ms(try_cast(bar ->> 0 AS BIGINT))::DATE AS bar_date,
       round(number[1], 2)::DOUBLE AS open_price, round(number[2], 2)::DOUBLE AS high_price,
       round(number[3], 2)::DOUBLE AS low_price, round(number[4], 2)::DOUBLE AS close_price,
       round(number[5], 6)::DOUBLE AS volume_base, round(number[7], 2)::DOUBLE AS volume_quote,
       try_cast(regexp_extract(bar ->> 8, '^-?\d+$') AS BIGINT) AS trades,
       round(number[9], 6)::DOUBLE AS taker_buy_volume,
       round(number[10], 2)::DOUBLE AS taker_buy_quote,
       if(number[5] > 0, round((number[9] / number[5])::DECIMAL(38, 14), 6)::DOUBLE, NULL)
           AS taker_buy_ratio
FROM numbered
WHERE open_price + high_price + low_price + close_price + volume_base + volume_quote + trades
      + taker_buy_volume + taker_buy_quote IS NOT NULL
