"""Default timestamps for the built-in queries.

Every job takes its run time as an argument, which makes reruns deterministic. The built-in queries
default to these timestamps (all UTC); a scheduled job passes its own.
"""

from datetime import date, datetime

BUILD_TIME = datetime(2025, 1, 1, 1)
LOAD_TIME = datetime(2025, 1, 7, 0)
REBUILD_TIME = datetime(2025, 1, 7, 1)

FRESHNESS_CHECK_TIMES = (
    datetime(2025, 1, 1, 6),
    datetime(2025, 1, 1, 18),
    datetime(2025, 1, 2, 18),
    datetime(2025, 1, 4, 6),
)

NIGHTLY_RUNS = (
    datetime(2024, 12, 27, 1),
    datetime(2024, 12, 28, 1),
    datetime(2024, 12, 29, 1),
    datetime(2024, 12, 30, 1),
    datetime(2024, 12, 31, 1),
    datetime(2025, 1, 1, 1),
)
FORECAST_RUNS = NIGHTLY_RUNS[-3:]
AUDIT_TIME = datetime(2024, 12, 29, 12)
MARKET_AUDIT_TIME = datetime(2024, 12, 31, 1)

# Models train on rows dated before these cutoffs and score the rest.
DAILY_MODEL_CUTOFF = date(2024, 12, 1)
NOON_MODEL_CUTOFF = date(2024, 12, 24)
