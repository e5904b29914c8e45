"""Parse market snapshots from exchange bars and market-cap API responses."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MILLIS_PER_DAY, epoch_to_date
from tickloom.functions.numeric import round_half_away
from tickloom.functions.payloads import (
    rejection_reason,
    to_number,
    to_long,
    with_json_body,
)
from tickloom.operators.keyed import (
    deduplicate_by_key,
    get_latest_per_key,
    get_top_per_key,
)

# The exchange sends each bar as a positional array: column -> (position, decimal places).
# The trade count has no decimal places: it must be an integer. Position 0 is the bar's open time.
BAR_FIELD_SPECS = {
    "open_price": (1, 2),
    "high_price": (2, 2),
    "low_price": (3, 2),
    "close_price": (4, 2),
    "volume_base": (5, 6),
    "volume_quote": (7, 2),
    "trades": (8, None),
    "taker_buy_volume": (9, 6),
    "taker_buy_quote": (10, 2),
}
RATIO_DECIMALS = 6
BAR_COLUMNS = (*BAR_FIELD_SPECS, "taker_buy_ratio")

# Numbers may or may not be quoted, so all values are read as strings.
_KLINES_SCHEMA = "array<array<string>>"
_MARKET_CAPS_SCHEMA = "struct<market_caps:array<array<string>>>"


def _parse_entry_date(entry: Column) -> Column:
    """Parse the UTC date of a bar or market-cap entry from the timestamp at position 0."""
    return epoch_to_date(to_number(F.get(entry, 0)), MILLIS_PER_DAY).alias("day")


def _parse_unrounded_bar(listed: Column) -> Column:
    fields = []
    for name, (position, decimals) in BAR_FIELD_SPECS.items():
        raw_value = F.get(listed, position)
        fields.append(
            (to_number(raw_value) if decimals else raw_value.try_cast("bigint")).alias(
                name
            )
        )
    return F.struct(_parse_entry_date(listed), *fields)


def _round_bar(exact: Column) -> Column:
    fields = [
        (round_half_away(exact[name], decimals) if decimals else exact[name]).alias(
            name
        )
        for name, (_, decimals) in BAR_FIELD_SPECS.items()
    ]
    volume = exact["volume_base"]
    ratio = round_half_away(
        exact["taker_buy_volume"] / F.when(volume > 0, volume), RATIO_DECIMALS
    )
    return F.struct(exact["day"].alias("day"), *fields, ratio.alias("taker_buy_ratio"))


def _parse_bars(listed: Column) -> Column:
    """Parse positional bars into structs of ``day`` and rounded values, null where unparseable.

    The taker-buy ratio uses the unrounded volumes and is null if there was no volume. Converting
    column by column instead would generate a method too large for the JVM to compile.
    """
    return F.transform(F.transform(listed, _parse_unrounded_bar), _round_bar)


def _is_complete(bar: Column) -> Column:
    return reduce(operator.and_, (bar[name].isNotNull() for name in BAR_FIELD_SPECS))


def _parse_market_cap(entry: Column) -> Column:
    return to_long(F.get(entry, 1)).alias("market_cap_usd")


def _rejected_payload() -> Column:
    return F.when(F.col("reason").isNotNull(), F.col("payload")).alias("content")


def parse_exchange_responses(klines: DataFrame) -> DataFrame:
    """Return each exchange response's first bar, or a rejection ``reason`` and raw ``content``."""
    bars, bar = F.col("body"), F.col("bar")
    return (
        with_json_body(klines, _KLINES_SCHEMA)
        .withColumn("bar", F.get(_parse_bars(bars), 0))
        .withColumn("reason", rejection_reason(bars, _is_complete(bar)))
        .select(
            "fetch_id",
            "symbol",
            "fetched_at",
            F.col("fetched_at").cast("date").alias("snapshot_date"),
            F.hour("fetched_at").alias("snapshot_hour"),
            *(bar[name].alias(name) for name in BAR_COLUMNS),
            "reason",
            _rejected_payload(),
        )
    )


def parse_market_cap_responses(caps: DataFrame) -> DataFrame:
    """Return each response's last market cap, truncated, or a ``reason`` and raw ``content``."""
    entries = F.col("body.market_caps")
    return (
        with_json_body(caps, _MARKET_CAPS_SCHEMA)
        .select("*", _parse_market_cap(F.try_element_at(entries, F.lit(-1))))
        .withColumn(
            "reason", rejection_reason(entries, F.col("market_cap_usd").isNotNull())
        )
        .select(
            "fetch_id", "answered_at", "market_cap_usd", "reason", _rejected_payload()
        )
    )


def _get_fetches_by_kind(klines: DataFrame, fetch_kind: str) -> DataFrame:
    return deduplicate_by_key(
        klines.filter(F.col("fetch_kind") == fetch_kind), ["fetch_id"]
    )


def parse_scheduled_snapshots(klines: DataFrame, caps: DataFrame) -> DataFrame:
    """Return one row per scheduled fetch with its bar and market cap, or a rejection ``reason``.

    A valid bar without a valid market cap is rejected as ``no_market_cap``. Responses are parsed
    before the shuffle, and deduplication reuses the shuffle of typed rows that the join requires.
    """
    bars = deduplicate_by_key(
        parse_exchange_responses(klines.filter("fetch_kind = 'scheduled'")),
        ["fetch_id"],
    )
    market_caps = deduplicate_by_key(
        parse_market_cap_responses(caps), ["fetch_id"]
    ).select("fetch_id", "market_cap_usd", F.col("content").alias("cap_content"))
    is_missing_cap = F.col("reason").isNull() & F.col("market_cap_usd").isNull()
    return (
        bars.join(market_caps, "fetch_id", "left")
        .withColumns(
            {
                "reason": F.when(is_missing_cap, "no_market_cap").otherwise(
                    F.col("reason")
                ),
                "content": F.when(is_missing_cap, F.col("cap_content")).otherwise(
                    F.col("content")
                ),
            }
        )
        .drop("cap_content")
    )


def _explode_entries(
    responses: DataFrame, listed: Column, *extra_columns: str
) -> DataFrame:
    """Explode ``listed`` into one row per ``entry``, with its ``position`` and ``snapshot_date``.

    The outer explode stops Spark from parsing each response again just to filter out empty arrays.
    """
    return (
        responses.select(
            "fetch_id",
            *extra_columns,
            F.posexplode_outer(listed).alias("position", "entry"),
        )
        .withColumn("snapshot_date", F.col("entry.day"))
        .filter("snapshot_date IS NOT NULL")
    )


def parse_backfill_snapshots(klines: DataFrame, caps: DataFrame) -> DataFrame:
    """Return one end-of-day snapshot per symbol and date from the backfill responses.

    Unparseable bars are skipped. Deduplication keeps the first listed bar of the latest fetch. The
    market cap is the last one that the same fetch lists for that date, if any.
    """
    fetches = _get_fetches_by_kind(klines, "backfill")
    bars = (
        _explode_entries(
            with_json_body(fetches, _KLINES_SCHEMA),
            _parse_bars(F.col("body")),
            "symbol",
            "fetched_at",
        )
        .filter(_is_complete(F.col("entry")))
        .select("*", "entry.*")
    )
    latest_bars = get_top_per_key(
        bars, ["symbol", "snapshot_date"], "fetched_at", "fetch_id", -F.col("position")
    )

    join_keys = ["fetch_id", "snapshot_date"]
    cap_responses = deduplicate_by_key(caps, ["fetch_id"]).join(
        fetches, "fetch_id", "left_semi"
    )
    cap_entries = F.transform(
        "body.market_caps",
        lambda cap: F.struct(_parse_entry_date(cap), _parse_market_cap(cap)),
    )
    market_caps = _explode_entries(
        with_json_body(cap_responses, _MARKET_CAPS_SCHEMA), cap_entries
    ).select(*join_keys, "position", "entry.market_cap_usd")
    return latest_bars.join(
        get_latest_per_key(market_caps, join_keys, "position"), join_keys, "left"
    ).select(
        "symbol",
        "snapshot_date",
        "fetch_id",
        *BAR_COLUMNS,
        "market_cap_usd",
        "fetched_at",
    )
