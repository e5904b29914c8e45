"""Edge case tests for the column expressions."""

from __future__ import annotations

from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from tests.support import at, day
from tickloom.functions import clock, market, numeric, payloads
from tickloom.runtime import create_literal_df


def assert_maps(spark, column_fn, data_type: str, expected: dict) -> None:
    input_df = create_literal_df(spark, zip(expected), f"given {data_type}")
    assert (
        dict(input_df.select("given", column_fn(F.col("given"))).collect()) == expected
    )


def test_decimal_halves_round_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        100.05 / 2: 50.03,
        0.125: 0.13,
        1.00499999: 1.0,
    }
    expected |= {-0.001: 0.0, 1e30: 1e30, 1.7e308: 1.7e308, None: None}
    assert_maps(
        spark, lambda value: numeric.round_half_away(value, 2), "double", expected
    )


def test_rounded_quotients_match_decimal_arithmetic(spark):
    rng = Random(1)
    pairs = [
        (rng.randrange(10**11), rng.choice((2, 4, 7, 10, 200))) for _ in range(5_000)
    ]
    expected = {
        cents
        / 100
        / trades: float(
            (Decimal(cents) / 100 / trades).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for cents, trades in pairs
    }
    assert_maps(
        spark, lambda value: numeric.round_half_away(value, 2), "double", expected
    )


def test_relative_change_from_zero_is_null(spark):
    expected = {0.0: None, None: None, 4.0: 0.25, -5.0: -2.0}
    assert_maps(
        spark,
        lambda base: numeric.relative_change(F.lit(5.0), base),
        "double",
        expected,
    )


def test_buy_pressure_lower_bounds_are_inclusive(spark):
    expected = {
        0.55: "strong_buy_pressure",
        0.5: "moderate_buy_pressure",
        0.45: "neutral_or_mild_sell_pressure",
        0.4499: "strong_sell_pressure",
        None: "strong_sell_pressure",
    }
    assert_maps(spark, market.buy_pressure, "double", expected)


def test_null_price_has_neutral_direction(spark):
    expected = {3.0: "up", 1.0: "down", 2.0: "neutral", None: "neutral"}
    assert_maps(
        spark, lambda price: market.classify_direction(price, 2), "double", expected
    )


def test_slot_start_ignores_dst(spark):
    expected = {
        at("2024-03-10 02:30"): at("2024-03-10"),
        at("2024-03-10 04:00"): at("2024-03-10 04:00"),
        at("2024-11-03 23:59:59.999999"): at("2024-11-03 20:00"),
        at("1969-12-31 07:00"): at("1969-12-31 04:00"),
    }
    assert_maps(spark, clock.slot_start, "timestamp_ntz", expected)


def test_hours_between_ignores_dst(spark):
    midnight = clock.timestamp(at("2024-03-10"))
    expected = {at("2024-03-11"): 24.0, at("2024-03-09 23:30"): -0.5, None: None}
    assert_maps(
        spark, lambda end: clock.hours_between(midnight, end), "timestamp_ntz", expected
    )


def test_epoch_times_are_converted_to_utc_dates(spark):
    expected = {
        86_399: day("1970-01-01"),
        86_400: day("1970-01-02"),
        -1: day("1969-12-31"),
    }
    expected |= {2**62: None, None: None}
    assert_maps(
        spark, lambda seconds: clock.epoch_to_date(seconds, 86_400), "bigint", expected
    )


def test_timezone_aware_datetimes_are_converted_to_utc():
    aware_time = at("2025-01-01 03:00").replace(tzinfo=timezone(timedelta(hours=2)))
    assert clock.as_utc(aware_time) == at("2025-01-01 01:00")


def parse_payloads(spark, raw_payloads, column: str) -> dict:
    responses_df = create_literal_df(
        spark,
        [(200, payload) for payload in raw_payloads],
        "http_status int, payload string",
    )
    parsed_df = payloads.with_json_body(responses_df, "array<array<string>>")
    return dict(parsed_df.select("payload", column).collect())


def test_invalid_json_is_flagged_as_malformed(spark):
    # Synthetic corrupt response payloads.
    malformed = [
        "",
        "[[1]",
        "[[1]] x",
        "[[1]]]",
        "[[1]]}",
        '[[1]],"a":2',
        "[['a']]",
        "[[NaN]]",
        None,
    ]
    malformed += ["[[1]],[[2]]", "[[1]][[2]]", "[[1]]]}", "[[1],]"]
    malformed += [
        '[[1]]],"x":[1',
        '[[1]]],"x":[[[1]]',
        '[[1]]]},"sealed":{"x":[[[1]]',
        "[7,{1:2}]",
    ]
    malformed += ["[7,01]", "[7,1.]", '[7,"\\q"]', '[[1],7]],"x":[1']
    expected = dict.fromkeys(malformed, "malformed") | dict.fromkeys(
        [" [[1]]\n", "{}", "null", "3"]
    )
    assert parse_payloads(spark, expected, "fault") == expected


def test_json_parsing_keeps_elements_matching_schema(spark):
    expected = {
        '[[1,"2"],7,{"a":[3]},[4]]': [["1", "2"], None, None, ["4"]],
        '{"a":[[1]]}': None,
    }
    assert parse_payloads(spark, expected, "body") == expected


def test_to_number_accepts_only_finite_decimal_strings(spark):
    expected = {"1.5": 1.5, "-2E3": -2_000.0, ".5": 0.5}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", "n/a", "", None]
    )
    assert_maps(spark, payloads.to_number, "string", expected)


def test_to_long_truncates_without_losing_integer_precision(spark):
    expected = {
        "1900000000000.7": 1_900_000_000_000,
        "-1.9": -1,
        "1.5e3": 1_500,
        "1e30": None,
    }
    expected |= {"9007199254740993": 9_007_199_254_740_993}
    expected |= {"99999999999999.999": 99_999_999_999_999}
    assert_maps(spark, payloads.to_long, "string", expected)
