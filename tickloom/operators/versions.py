"""SCD Type 2 history: the versions of each key and their validity intervals.

A run is a full snapshot of a table at one time. With ``u`` as a row's update time, the rules are:

* a new key opens a version valid from ``u``;
* a later ``u`` closes the open version and opens the next, no earlier than the old one's start;
* an equal or earlier ``u`` is ignored, even if the values differ;
* a key missing from a run has its version closed at the run time, no earlier than its start;
* a key that reappears opens a version from ``u``, no earlier than its previous version's end.

Each run produces *changes*: one row per opened version and one per deleted key, with the columns
``version_no``, ``run_at``, ``changed_at`` and ``is_deletion``. A version is valid until the next
change to its key, so the change log is append-only. :func:`build_versions` derives ``valid_from``
and ``valid_to`` from it.

A run needs only each key's *state*: its latest change, with no value columns and a null ``run_at``.

Keys and update times must not be null, and keys must be unique within a run. Every window
partition in this module is therefore bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import timestamp
from tickloom.operators.keyed import get_latest_per_key
from tickloom.runtime import create_literal_df

_CHANGE_COLUMNS = ("version_no", "run_at", "changed_at", "is_deletion")


def _build_change_columns(
    run_at: Column, changed_at: Column, is_deletion: Column | bool
) -> list[Column]:
    return [
        run_at.alias("run_at"),
        changed_at.alias("changed_at"),
        F.lit(is_deletion).alias("is_deletion"),
    ]


def _select_state_columns(
    changes_df: DataFrame, key_cols: Sequence[str], updated_at_col: str
) -> DataFrame:
    return changes_df.select(
        *key_cols, *(c for c in (updated_at_col, *_CHANGE_COLUMNS) if c not in key_cols)
    )


def _as_state(latest_changes_df: DataFrame) -> DataFrame:
    return latest_changes_df.withColumn("run_at", F.lit(None).cast("timestamp_ntz"))


def build_state(
    changes_df: DataFrame, key_cols: Sequence[str], updated_at_col: str
) -> DataFrame:
    """Build the state of each key from its latest change."""
    return _as_state(
        get_latest_per_key(
            _select_state_columns(changes_df, key_cols, updated_at_col),
            key_cols,
            "run_at",
        )
    )


def update_state(
    state_df: DataFrame | None,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    updated_at_col: str,
) -> DataFrame:
    """Upsert one run's changes into the state. ``state_df`` is ``None`` for the first run."""
    updates_df = _as_state(_select_state_columns(changes_df, key_cols, updated_at_col))
    if state_df is None:
        return updates_df
    existing_df = _select_state_columns(state_df, key_cols, updated_at_col).alias(
        "held"
    )
    join_condition = [
        F.col(f"held.{name}").eqNullSafe(F.col(f"renewed.{name}")) for name in key_cols
    ]
    return existing_df.join(
        updates_df.alias("renewed"), join_condition, "left_anti"
    ).unionByName(updates_df)


def get_initial_changes(
    current_df: DataFrame, updated_at_col: str, run_at: datetime
) -> DataFrame:
    """Return the changes for the initial run, in which every row opens version 1 of its key."""
    change_cols = _build_change_columns(timestamp(run_at), F.col(updated_at_col), False)
    return current_df.select("*", F.lit(1).alias("version_no"), *change_cols)


def get_incremental_changes(
    state_df: DataFrame,
    current_df: DataFrame,
    key_cols: Sequence[str],
    updated_at_col: str,
    run_at: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Return the changes for an incremental run, using a single join against the state."""
    previous_df = state_df.select(
        *key_cols,
        F.col("version_no").alias("_last_no"),
        F.col("changed_at").alias("_last_change"),
        F.when(~F.col("is_deletion"), F.col(updated_at_col)).alias("_held"),
    )
    updated_at = F.col(updated_at_col)
    prev_updated_at = F.col("_held")
    run_ts = timestamp(run_at)
    opens_version = updated_at.isNotNull() & (
        prev_updated_at.isNull() | (updated_at > prev_updated_at)
    )
    is_deleted = (
        updated_at.isNull() & prev_updated_at.isNotNull() & F.lit(close_missing)
    )
    changed_at = F.greatest(F.coalesce(updated_at, run_ts), "_last_change")
    return (
        current_df.join(previous_df, list(key_cols), "full")
        .filter(opens_version | is_deleted)
        .select(
            *current_df.columns,
            (F.zeroifnull("_last_no") + opens_version.cast("int")).alias("version_no"),
            *_build_change_columns(run_ts, changed_at, updated_at.isNull()),
        )
    )


def collect_run_times(runs_df: DataFrame, run_col: str) -> list[datetime]:
    """Return the sorted distinct run times. Only one value per run is collected to the driver."""
    return sorted(run_at for (run_at,) in runs_df.select(run_col).distinct().collect())


def classify_rows(
    runs_df: DataFrame, key_cols: Sequence[str], updated_at_col: str, run_col: str
) -> DataFrame:
    """Classify each row in a union of runs by change type, in a single shuffle.

    ``change`` is ``new``, ``returned``, ``changed`` or ``unchanged``. ``gone_at`` is the next run's
    time if the key is missing from that run. ``valid_from`` is the start of the row's version.
    """
    run_times = collect_run_times(runs_df, run_col)
    # One row per run, so it is small enough to broadcast regardless of the size of the runs.
    run_calendar_df = create_literal_df(
        runs_df.sparkSession,
        zip_longest(run_times, run_times[1:]),
        f"{run_col} timestamp_ntz, _next_run timestamp_ntz",
    )

    run_window = Window.partitionBy(*key_cols).orderBy(run_col)
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    run_at = F.col(run_col)
    next_run_at = F.col("_next_run")
    missed_at = F.col("_missed_at")
    expected_at = F.lag(next_run_at).over(run_window)
    # Compare update times only within a streak of consecutive runs that contain the key.
    update_order = F.struct("_stay", updated_at_col)
    change_type = (
        F.when(F.col("_is_first"), "new")
        .when(missed_at.isNotNull(), "returned")
        .when(update_order > F.max(update_order).over(preceding_window), "changed")
        .otherwise("unchanged")
    )
    return (
        runs_df.join(F.broadcast(run_calendar_df), run_col)
        .withColumns(
            {
                "_is_first": expected_at.isNull(),
                "_missed_at": F.when(expected_at < run_at, expected_at),
                "gone_at": F.when(
                    ~F.lead(run_at).over(run_window).eqNullSafe(next_run_at),
                    next_run_at,
                ),
            }
        )
        .withColumns(
            {
                "_stay": F.count(missed_at).over(cumulative_window),
                "valid_from": F.max(F.greatest(updated_at_col, missed_at)).over(
                    cumulative_window
                ),
            }
        )
        .select(*runs_df.columns, change_type.alias("change"), "gone_at", "valid_from")
    )


def get_all_changes(
    runs_df: DataFrame, key_cols: Sequence[str], updated_at_col: str, run_col: str
) -> DataFrame:
    """Return the changes for a union of runs in one batch, as if they were applied sequentially."""
    opens_version = F.col("change") != "unchanged"
    deleted_at = F.col("gone_at")
    version_no = F.count_if(opens_version).over(
        Window.partitionBy(*key_cols).orderBy(run_col)
    )
    open_change = F.struct(
        *_build_change_columns(F.col(run_col), F.col("valid_from"), False)
    )
    delete_change = F.struct(
        *_build_change_columns(deleted_at, F.greatest(deleted_at, "valid_from"), True)
    )
    return (
        classify_rows(runs_df, key_cols, updated_at_col, run_col)
        .filter(opens_version | deleted_at.isNotNull())
        .withColumn("version_no", version_no.cast("int"))
        .select(
            *(name for name in runs_df.columns if name != run_col),
            "version_no",
            F.inline(F.array(F.when(opens_version, open_change), delete_change)),
        )
        .filter("run_at IS NOT NULL")
    )


def build_versions(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build one row per version from the change log, with the values it had when it was opened.

    ``first_seen_at`` is the run that opened it, and ``valid_to`` is null while it is open.
    """
    next_changed_at = F.lead("changed_at").over(
        Window.partitionBy(*key_cols).orderBy("run_at")
    )
    id_parts = [F.col(name).cast("string") for name in (*key_cols, "version_no")]
    return (
        changes_df.withColumn("valid_to", next_changed_at)
        .filter("NOT is_deletion")
        .withColumn("version_id", F.md5(F.concat_ws("\x1f", *id_parts)))
        .withColumnsRenamed({"run_at": "first_seen_at", "changed_at": "valid_from"})
        .drop("is_deletion")
    )


def find_invalid_versions(versions_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return any versions that violate the SCD Type 2 invariants, with the reason in ``fault``."""
    version_window = Window.partitionBy(*key_cols).orderBy("version_no")
    next_valid_from = F.lead("valid_from").over(version_window)
    valid_to = F.col("valid_to")
    violation = (
        F.when(
            F.col("version_no") != F.row_number().over(version_window), "misnumbered"
        )
        .when(valid_to.isNull() & next_valid_from.isNotNull(), "open_but_superseded")
        .when(valid_to > next_valid_from, "overlaps_next")
        .when(valid_to < F.col("valid_from"), "ends_before_start")
    )
    return versions_df.select(
        *key_cols, "version_no", "valid_from", "valid_to", violation.alias("fault")
    ).filter("fault IS NOT NULL")
