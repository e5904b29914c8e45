WITH forecast AS (
    SELECT symbol, prediction_date AS market_date, version_no, base_date, predicted_close,
           actual_realtime_close, actual_fetched_at, error_pct, validation_status,
           valid_from, valid_to
    FROM {forecast_versions}
    WHERE valid_from <= '2024-12-31 01:00:00' AND (valid_to <= '2024-12-31 01:00:00') IS NOT TRUE
), seen AS (
    SELECT symbol, snapshot_date AS market_date, count(*) AS snapshots,
           max(fetched_at) AS last_fetched_at, last(close_price ORDER BY fetched_at) AS last_close,
           last(buy_pressure_level ORDER BY fetched_at) AS last_buy_pressure_level
    FROM {intraday_versions}
    WHERE valid_from <= '2024-12-31 01:00:00' AND (valid_to <= '2024-12-31 01:00:00') IS NOT TRUE
      AND snapshot_date IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (ifnull(snapshots, 0) AS snapshots)
FROM forecast FULL JOIN seen USING (symbol, market_date)
