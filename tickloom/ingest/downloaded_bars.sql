-- Every complete bar of every download, with its place in the list.
SELECT fetch_id, symbol, fetch_kind, run_date, end_date, fetched_at, place, bar.bar_date,
       round(bar.open_price::DECIMAL(38, 10), 2)::DOUBLE AS open_price,
       round(bar.high_price::DECIMAL(38, 10), 2)::DOUBLE AS high_price,
       round(bar.low_price::DECIMAL(38, 10), 2)::DOUBLE AS low_price,
       round(bar.close_price::DECIMAL(38, 10), 2)::DOUBLE AS close_price,
       bar.volume
FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place FROM daily_fetches)
WHERE bar.bar_date IS NOT NULL
  AND bar.open_price + bar.high_price + bar.low_price + bar.close_price + bar.volume IS NOT NULL
