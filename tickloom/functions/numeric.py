"""Numeric helpers that handle dirty price data without raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for treating a value just below a half as a tie, in units of the last retained decimal:
# an absolute term for floating-point cancellation plus two ULPs of the value, capped at a maximum.
_ROUNDING_ABS_TOLERANCE = 1e-8
_ROUNDING_REL_TOLERANCE = 2.0**-51
_ROUNDING_MAX_TOLERANCE = 1e-3


def round_half_away(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with decimal ties rounded away from zero.

    ``100.05 / 2`` is exactly 50.025 but slightly less as a double, so ``F.round`` gives 50.02.
    Adding a small tolerance to the magnitude first gives 50.03 and avoids a decimal cast, which
    would be slow and could overflow.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    tolerance = F.least(
        scaled * _ROUNDING_REL_TOLERANCE + _ROUNDING_ABS_TOLERANCE,
        F.lit(_ROUNDING_MAX_TOLERANCE),
    )
    # The second bound matters only for values so large that scaling them overflows.
    return (
        F.signum(value) * F.least(F.rint(scaled + tolerance) / scale, F.abs(value) + 1)
        + 0.0
    )


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base`` as a fraction, or null when the base is zero."""
    return F.try_divide(value - base, base)


def as_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage rounded to four decimal places."""
    return round_half_away(fraction * 100, 4)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def fraction_true(condition: Column) -> Column:
    """Return an aggregate for the fraction of all rows where the condition is true."""
    return F.avg(is_true(condition).cast("double"))


def safe_corr(left: Column, right: Column) -> Column:
    """Return a Pearson correlation aggregate; a constant column yields null instead of an error."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(both_vary, F.try_divide(F.covar_pop(left, right), stddev_product))
