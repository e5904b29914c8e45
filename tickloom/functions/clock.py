"""UTC time arithmetic on ``timestamp_ntz``, independent of the session time zone.

Spark's ``date_trunc``, ``unix_millis`` and ``timestampdiff`` use the session time zone, so their
results shift around daylight saving transitions. These helpers are unaffected.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_HOURS = 4
SLOTS_PER_DAY = 24 // SLOT_HOURS
SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 1_000 * SECONDS_PER_DAY

# Sentinel for an unknown load time; sorts before every real load time.
MIN_TIMESTAMP = datetime(1900, 1, 1)

_EPOCH = datetime(1970, 1, 1)

# 0001-01-01 and 9999-12-31, in days since the Unix epoch.
_FIRST_EPOCH_DAY = -719_162
_LAST_EPOCH_DAY = 2_932_896


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as naive UTC, the default when no time is supplied."""
    return as_utc(datetime.now(UTC))


def timestamp(moment: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return F.lit(as_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Build an interval of whole hours."""
    return F.make_dt_interval(F.lit(0), F.lit(hours))


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return (end - start).cast("decimal(24,6)").cast("double") / 3_600


def epoch_seconds(moment: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (moment - timestamp(_EPOCH)).cast("bigint")


def epoch_to_date(epoch_time: Column, units_per_day: int) -> Column:
    """Convert an epoch time to a UTC date, or null if it falls outside years 1 to 9999."""
    epoch_day = F.floor(epoch_time / units_per_day)
    in_range = epoch_day.between(_FIRST_EPOCH_DAY, _LAST_EPOCH_DAY)
    return F.when(in_range, F.date_from_unix_date(epoch_day.try_cast("int")))


def day_start_ms(day: Column) -> Column:
    """Return midnight UTC of a date in epoch milliseconds."""
    return F.unix_date(day).cast("bigint") * MILLIS_PER_DAY


def slot_number(moment: Column, slot_hours: int = SLOT_HOURS) -> Column:
    """Return the zero-based index of a timestamp's slot within its day."""
    return (F.hour(moment) / slot_hours).cast("int")


def slot_boundary(
    day: Column, slot_index: Column, slot_hours: int = SLOT_HOURS
) -> Column:
    """Return the start time of slot ``slot_index`` on the given day."""
    return day.cast("timestamp_ntz") + hours_interval(slot_index * slot_hours)


def slot_start(moment: Column, slot_hours: int = SLOT_HOURS) -> Column:
    """Truncate a timestamp to the start of its slot."""
    return slot_boundary(
        moment.cast("date"), slot_number(moment, slot_hours), slot_hours
    )
