"""Column expressions for market data: returns, directions, buy pressure and sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_true

# Labels and score range of the Fear & Greed Index.
SENTIMENT_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")
SENTIMENT_RANGE = (0, 100)
NEUTRAL_SENTIMENT = 50

# Buy-pressure levels from weakest to strongest, and the taker-buy ratio thresholds between them.
PRESSURE_LEVELS = (
    "strong_sell_pressure",
    "neutral_or_mild_sell_pressure",
    "moderate_buy_pressure",
    "strong_buy_pressure",
)
PRESSURE_BOUNDS = (0.45, 0.50, 0.55)


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Return a value's bucket label. Lower bounds are inclusive; null maps to the lowest bucket."""
    bucket = F.lit(labels[0])
    for lower_bound, label in zip(bounds, labels[1:], strict=True):
        bucket = F.when(value >= lower_bound, label).otherwise(bucket)
    return bucket


def buy_pressure(taker_buy_ratio: Column) -> Column:
    """Map a taker-buy ratio to a pressure level. Null counts as no buys (strong sell pressure)."""
    return bucketize(taker_buy_ratio, PRESSURE_BOUNDS, PRESSURE_LEVELS)


def classify_direction(value: Column, base: Column | float) -> Column:
    """Return ``up`` or ``down`` relative to ``base``, or ``neutral`` for equal or null values."""
    return F.when(value > base, "up").when(value < base, "down").otherwise("neutral")


def compound(price: Column, daily_return: Column, days: Column) -> Column:
    """Compound a price at a constant daily return over the given number of days."""
    return price * F.pow(daily_return + 1, days)


def normalize_sentiment_label(label: Column) -> Column:
    """Replace null or unrecognized sentiment labels with ``Unknown``."""
    return F.when(label.isin(*SENTIMENT_LABELS), label).otherwise("Unknown")


def price_violations(
    open_: Column, high: Column, low: Column, close: Column
) -> dict[str, Column]:
    """Return OHLC violation conditions keyed by rule name. Null prices are ignored."""
    min_price = F.least(open_, high, low, close)
    max_price = F.greatest(open_, high, low, close)
    return {
        "non_positive": is_true(min_price <= 0),
        "high_too_low": is_true(high < max_price),
        "low_too_high": is_true(low > min_price),
    }
