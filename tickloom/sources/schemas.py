"""Explicit schemas for all input tables. Schema inference is never used.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

DAILY_KEY = ("symbol", "trade_date")
SNAPSHOT_KEY = ("symbol", "fetched_at")
FORECAST_KEY = ("symbol", "prediction_date")

_PRICE_COLUMNS_DDL = ", ".join(f"{price} double" for price in PRICE_COLUMNS)
_DAILY_BAR_SCHEMA = f"""
    symbol string, trade_date date, {_PRICE_COLUMNS_DDL}, volume bigint,
    fetched_at timestamp_ntz, inserted_at timestamp_ntz"""

SCHEMAS = {
    "raw_daily": _DAILY_BAR_SCHEMA,
    "raw_sentiment": """
        trade_date date, fng_value int, fng_label string,
        fetched_at timestamp_ntz, inserted_at timestamp_ntz""",
    "raw_intraday": f"""
        symbol string, fetched_at timestamp_ntz, snapshot_date date, snapshot_hour int, {_PRICE_COLUMNS_DDL},
        volume_base double, volume_quote double, trades bigint,
        taker_buy_volume double, taker_buy_quote double, taker_buy_ratio double,
        market_cap_usd bigint, inserted_at timestamp_ntz""",
    "daily_fetches": f"""
        fetch_id bigint, symbol string, fetch_kind string, run_date date, end_date date,
        fetched_at timestamp_ntz, bars array<struct<bar_date date, {_PRICE_COLUMNS_DDL}, volume bigint>>""",
    "sentiment_fetches": """
        fetch_id bigint, fetch_kind string, run_date date, fetched_at timestamp_ntz,
        http_status int, payload string""",
    "kline_fetches": """
        fetch_id bigint, symbol string, fetch_kind string, fetched_at timestamp_ntz,
        http_status int, payload string""",
    "cap_fetches": "fetch_id bigint, answered_at timestamp_ntz, http_status int, payload string",
    "trade_ticks": """
        tick_id bigint, symbol string, traded_at timestamp_ntz, price double, quantity double,
        taker_is_buyer boolean, received_at timestamp_ntz""",
    "daily_extracts": f"extracted_at timestamp_ntz, {_DAILY_BAR_SCHEMA}",
    "snapshot_purges": """
        purge_id bigint, symbol string, fetched_at timestamp_ntz, purged_at timestamp_ntz""",
    "history_lookups": "lookup_id bigint, symbol string, trade_date date, as_of timestamp_ntz",
}
