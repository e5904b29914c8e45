"""Tests for OHLCV bars, interval flows and unified close prices, using hand-written rows."""

from __future__ import annotations

from tests.support import at, day, frame, values
from tickloom.series.bars import daily_bars, running_day_bars
from tickloom.series.closes import build_unified_closes
from tickloom.series.flows import compute_interval_flows, count_pressure_transitions
from tickloom.sources.schemas import PRICE_COLUMNS


def tick(tick_id: int, trade_time: str, price: float | None, **overrides) -> dict:
    base_row = {
        "tick_id": tick_id,
        "symbol": "A",
        "traded_at": at(f"2024-05-01 {trade_time}"),
    }
    return base_row | {"price": price, "quantity": 1.0} | overrides


def snapshot(fetched_at: str, **columns) -> dict:
    return {
        "symbol": "A",
        "fetched_at": at(fetched_at),
        "snapshot_date": at(fetched_at).date(),
    } | columns


def test_daily_bars_drop_invalid_and_duplicate_ticks_and_break_ties_by_id(spark):
    buy_tick = tick(7, "09:00", 5.0, taker_is_buyer=True)
    invalid_ticks = [
        tick(1, "00:00", None),
        tick(2, "00:00", 0.0),
        tick(3, "23:00", 9.0, quantity=0.0),
    ]
    ticks = [
        tick(8, "09:00", 3.0),
        buy_tick,
        buy_tick,
        tick(9, "09:00", 4.0, quantity=2.0),
        *invalid_ticks,
    ]
    bars_df = daily_bars(frame(spark, "trade_ticks", *ticks))
    assert values(
        bars_df, *PRICE_COLUMNS, "volume_quote", "trades", "taker_buy_ratio"
    ) == [(5.0, 5.0, 3.0, 4.0, 16.0, 3, 0.25)]


def test_running_bars_include_only_earlier_trades_and_forward_fill_empty_slots(spark):
    ticks_df = frame(spark, "trade_ticks", tick(1, "08:00", 2.0), tick(2, "20:00", 3.0))
    assert values(running_day_bars(ticks_df), "as_of", "close_price", "trades") == [
        (at("2024-05-01 12:00"), 2.0, 1),
        (at("2024-05-01 16:00"), 2.0, 1),
        (at("2024-05-01 20:00"), 2.0, 1),
        (at("2024-05-02 00:00"), 3.0, 2),
    ]


def test_flows_reset_at_midnight_and_flag_decreasing_cumulative_volume(spark):
    cumulative_volumes = {
        "2024-05-01 04:00": 5.0,
        "2024-05-01 20:00": 3.0,
        "2024-05-02 04:00": 1.0,
    }
    rows = [
        snapshot(ts, volume_base=volume) for ts, volume in cumulative_volumes.items()
    ]
    flows_df = compute_interval_flows(frame(spark, "raw_intraday", *rows, *rows))
    assert values(flows_df, "interval_start", "interval_volume", "volume_fell") == [
        (at("2024-05-01 00:00"), 5.0, False),
        (at("2024-05-01 04:00"), -2.0, True),
        (at("2024-05-02 00:00"), 1.0, False),
    ]


def test_pressure_transitions_do_not_cross_midnight(spark):
    ratios = {"01 00:00": 0.9, "01 04:00": 0.9, "01 08:00": None, "02 00:00": 0.9}
    rows = [
        snapshot(f"2024-05-{time}", taker_buy_ratio=ratio)
        for time, ratio in ratios.items()
    ]
    transitions_df = count_pressure_transitions(frame(spark, "raw_intraday", *rows))
    assert values(transitions_df, "from_level", "to_level", "share") == [
        ("strong_buy_pressure", "strong_buy_pressure", 0.5),
        ("strong_buy_pressure", "strong_sell_pressure", 0.5),
    ]


def test_unified_close_prefers_daily_bar_then_latest_priced_snapshot_then_forward_fill(
    spark,
):
    daily_closes = {"2024-05-01": 10.0, "2024-05-02": 0.0, "2024-05-04": 40.0}
    bars = [
        {"symbol": "A", "trade_date": day(d), "close_price": c}
        for d, c in daily_closes.items()
    ]
    snapshot_closes = {
        "2024-05-01 20:00": 11.0,
        "2024-05-02 16:00": 20.0,
        "2024-05-02 20:00": None,
    }
    snapshots = [
        snapshot(ts, close_price=close) for ts, close in snapshot_closes.items()
    ]
    closes_df = build_unified_closes(
        frame(spark, "raw_daily", *bars), frame(spark, "raw_intraday", *snapshots)
    )
    assert [
        row[1:]
        for row in values(closes_df, "trade_date", "close_price", "price_source")
    ] == [
        (10.0, "daily"),
        (20.0, "snapshot"),
        (20.0, "carried"),
        (40.0, "daily"),
    ]
