"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder leaves nothing readable if the job fails midway. Instead, Spark always
writes to a new folder, and the write is then committed by publishing a small JSON manifest that
lists the folders in the new table version::

    <table>/data/<write id>/period=2024-12-01/*.parquet
    <table>/versions/00000007.json

A date-partitioned table has one partition per period (day or month), and a write rewrites only the
affected partitions. Files are never deleted, so concurrent readers are unaffected. Each table
supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.errors import MissingTableError, TableConflictError
from tickloom.runtime import create_literal_df
from tickloom.sinks.files import FileStore

GRAINS = ("day", "month")

# A period is identified by its first day. None is used for null dates and unpartitioned tables.
Period = date | None

# Spark's folder name for rows whose partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per period. Above this many periods, shuffle first to avoid small files.
_FEW_PERIODS = 12


@dataclass(frozen=True)
class _TableVersion:
    number: int
    grain: str
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def _version_file(version: int) -> str:
    return f"versions/{version:08d}.json"


def _parse_partition_period(folder: str) -> Period:
    period = folder.partition("/period=")[2]
    return None if period in ("", _NULL_PARTITION) else date.fromisoformat(period)


class Table:
    """A snapshot of a stored table, as of this object's creation or its most recent write.

    ``dated_by`` is the date or timestamp column to partition by. ``grain`` takes effect when the
    table is created or replaced; otherwise the existing grain is kept. ``sorted_by`` is the column
    to sort by within each file.

    Each write returns the written rows, read back from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        grain: str = "day",
        sorted_by: str | None = None,
    ) -> None:
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
        self.spark = spark
        self.path = path
        self.dated_by = dated_by
        self._new_grain = grain
        self.sorted_by = sorted_by
        self._files = FileStore(spark, path)
        latest = self._latest_number()
        self._current = (
            self._load(_version_file(latest)) if latest else _TableVersion(0, grain)
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current.number

    @property
    def grain(self) -> str:
        return self._current.grain

    @property
    def notes(self) -> dict:
        """Metadata committed together with the data, such as a writer's source offsets."""
        return self._current.notes

    def exists(self) -> bool:
        return self.version > 0

    def period(self) -> Column:
        """Return the expression for a row's partition period."""
        return self._period(self.grain)

    def periods(self) -> set[Period]:
        """Return the periods that contain data files."""
        return set(map(_parse_partition_period, self._current.folders))

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Return the distinct periods in ``df``. Collects at most one value per calendar day."""
        if not self.dated_by:
            return {None}
        return {period for (period,) in df.select(self.period()).distinct().collect()}

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read all rows, or only the given periods. Later commits do not affect the result."""
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        return self._scan(
            self._current.folders if periods is None else self._folders_of(periods)
        )

    def read_in_order(self) -> DataFrame:
        """Read all rows, ordered by ``sorted_by``."""
        return self.read().orderBy(self.sorted_by)

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows added by :meth:`append` after the given version."""
        commits = (
            self._load(_version_file(n)) for n in range(version + 1, self.version + 1)
        )
        return self._scan(folder for commit in commits for folder in commit.appended)

    def replace(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite the table's rows, schema and ``notes`` metadata."""
        schema = df.schema.toNullable().jsonValue()
        grain = self._new_grain
        new_folders = self._write(df, grain, gather=grain == "day")
        self._publish(
            _TableVersion(
                self.version + 1, grain, schema, new_folders, notes=notes or {}
            )
        )
        return self._scan(new_folders)

    def append(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Append rows, creating the table if needed. Existing files are not modified."""
        next_version = self._following(df.schema, notes)
        new_folders = self._write(df, next_version.grain)
        self._publish(
            replace(
                next_version,
                folders=next_version.folders + new_folders,
                appended=new_folders,
            )
        )
        return self._scan(new_folders)

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[Period],
        notes: dict | None = None,
        audit_columns: Collection[str] = (),
    ) -> DataFrame:
        """Drop the partitions for ``periods`` and add ``df``, creating the table if needed.

        ``audit_columns`` describe this write only. They are written and returned, but are not
        added to the table schema.
        """
        next_version = self._following(df.drop(*audit_columns).schema, notes)
        new_folders = self._write(
            df, next_version.grain, gather=len(periods) > _FEW_PERIODS
        )
        retained_folders = self._folders_of(self.periods() - set(periods))
        self._publish(replace(next_version, folders=retained_folders + new_folders))
        return self._scan(new_folders, df.schema)

    def add_day(
        self,
        df: DataFrame,
        day: date,
        undated: Callable[[DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> DataFrame:
        """Add rows for a single ``day`` and overwrite the null-date partition in one commit.

        ``undated`` derives the new null-date rows from the written rows; any columns it omits read
        as null. Both are written directly to their partition folders, avoiding a sort by period.
        """
        next_version = self._following(df.schema, notes)
        dated_folder = self._write_period(
            df, day if next_version.grain == "day" else day.replace(day=1)
        )
        written_df = self._scan([dated_folder], df.schema)
        undated_folder = self._write_period(undated(written_df), None)
        retained_folders = self._folders_of(self.periods() - {None})
        self._publish(
            replace(
                next_version, folders=[*retained_folders, dated_folder, undated_folder]
            )
        )
        return written_df

    def compact(
        self,
        max_folders: int = 1,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each day or month partition that spans more than ``max_folders`` folders.

        Rows are unchanged unless ``merge_fn`` is given to merge each compacted partition's rows.
        """
        folder_counts = Counter(
            filter(None, map(_parse_partition_period, self._current.folders))
        )
        for period, count in folder_counts.items():
            if count > max_folders:
                df = self.read({period})
                self.replace_periods(
                    merge_fn(df) if merge_fn else df.hint("rebalance"), {period}
                )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed writes, for a retention job to expire."""
        active_folders = set(self._current.folders)
        write_dirs = (f"data/{name}" for name in self._files.names("data/*"))
        folders = (
            folder
            for write_dir in write_dirs
            for folder in self._periods_in(write_dir) or [write_dir]
        )
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers have no gaps."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _period(self, grain: str) -> Column:
        day = F.col(self.dated_by).cast("date")
        return day if grain == "day" else F.trunc(day, "month")

    def _folders_of(self, periods: Collection[Period]) -> list[str]:
        return [
            folder
            for folder in self._current.folders
            if _parse_partition_period(folder) in periods
        ]

    def _periods_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._files.names(f"{write_dir}/period=*")
        ]

    def _load(self, name: str) -> _TableVersion:
        return _TableVersion(**json.loads(self._files.read_text(name)))

    def _following(
        self, incoming_schema: StructType, notes: dict | None
    ) -> _TableVersion:
        """Build the next version's manifest, with the folder list unchanged.

        The incoming schema must contain every existing column. It may add new columns, which read
        as null for existing rows.
        """
        current_schema = (
            StructType.fromJson(self._current.schema) if self.exists() else StructType()
        )
        incoming_columns = {column.simpleString() for column in incoming_schema}
        if (
            missing := {column.simpleString() for column in current_schema}
            - incoming_columns
        ):
            raise TableConflictError(f"rows for {self.path} lack {sorted(missing)}")
        new_columns = [
            column
            for column in incoming_schema.toNullable()
            if column.name not in current_schema.names
        ]
        return replace(
            self._current,
            number=self.version + 1,
            schema=StructType([*current_schema, *new_columns]).jsonValue(),
            appended=[],
            notes=self.notes | (notes or {}),
        )

    def _publish(self, version: _TableVersion) -> None:
        if not self._files.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        ):
            raise TableConflictError(
                f"{self.path} was changed by another job meanwhile"
            )
        self._current = version

    def _scan(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(self._current.schema)
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, grain: str, gather: bool = False) -> list[str]:
        """Write ``df`` to a new folder and return that folder, or its partition folders.

        ``gather`` rebalances by period first, using as many tasks as each period's size requires.
        """
        write_dir = f"data/{uuid.uuid4().hex}"
        partition_columns = []
        if self.dated_by:
            df = df.withColumn("period", self._period(grain))
            partition_columns = ["period"]
            if gather:
                df = df.hint("rebalance", "period")
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, self.sorted_by)
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/{write_dir}")
        return self._periods_in(write_dir) if self.dated_by else [write_dir]

    def _write_period(self, df: DataFrame, period: Period) -> str:
        """Write a single period's rows to a new partition folder and return that folder."""
        folder = f"data/{uuid.uuid4().hex}/period={period or _NULL_PARTITION}"
        if self.sorted_by in df.columns:
            df = df.sortWithinPartitions(self.sorted_by)
        df.write.parquet(f"{self.path}/{folder}")
        return folder
