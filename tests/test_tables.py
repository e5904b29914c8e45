"""Tests for table storage: atomic commits, partition overwrites and idempotent keyed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, values
from tickloom.errors import MissingTableError, TableConflictError
from tickloom.runtime import create_literal_df
from tickloom.sinks.merge import append_new, merge
from tickloom.sinks.table import GRAINS, Table
from tickloom.sinks.warehouse import Warehouse

MAY_1 = at("2024-05-01 10:00")
MAY_2 = at("2024-05-02")
JUNE_1 = at("2024-06-01 23:59:59")


@pytest.fixture
def rows(spark):
    return lambda *data: create_literal_df(
        spark, data, "id int, seen timestamp_ntz, value int"
    )


@pytest.fixture(params=GRAINS)
def open_table(request, spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "things"), "seen", request.param)


def test_reading_missing_table_raises(open_table):
    assert not open_table().exists()
    with pytest.raises(MissingTableError):
        open_table().read()


def test_rows_are_partitioned_by_day_or_month(open_table, rows):
    table = open_table()
    input_df = rows((1, MAY_2, 0), (2, JUNE_1, 0), (3, None, 0))
    may_partition = day("2024-05-02" if table.grain == "day" else "2024-05-01")
    table.replace(input_df)
    assert (
        table.periods_of(input_df)
        == table.periods()
        == {may_partition, day("2024-06-01"), None}
    )


def test_partition_overwrite_preserves_rows_and_files_of_other_partitions(
    open_table, rows
):
    table = open_table()
    table.replace(
        rows((1, MAY_1, 0), (2, at("2024-04-30"), 0), (3, JUNE_1, 0), (4, None, 0))
    )
    other_partitions = {day("2024-06-01"), None}
    initial_files = table.read(other_partitions).inputFiles()
    table.replace_periods(rows((5, MAY_1, 0)), {day("2024-05-01")})
    assert values(open_table().read(), "id") == [2, 3, 4, 5]
    assert values(table.read(other_partitions), "id") == [3, 4]
    assert sorted(table.read(other_partitions).inputFiles()) == sorted(initial_files)


def test_interrupted_write_preserves_existing_rows_and_metadata(
    open_table, rows, stop_before
):
    open_table().replace(rows((1, MAY_1, 0)), {"step": 1})
    stop_before("things")
    with pytest.raises(InterruptedError):
        open_table().replace(rows((2, MAY_1, 0)), {"step": 2})
    assert values(open_table().read(), "id") == [1]
    assert open_table().notes == {"step": 1}
    assert len(open_table().unused_folders()) == 1


def test_reader_is_isolated_from_later_writes(open_table, rows):
    original_df = open_table().replace(rows((1, MAY_1, 0)))
    open_table().replace(rows())
    assert values(original_df, "id") == [1]
    assert values(open_table().read(), "id") == []


def test_second_concurrent_writer_raises_conflict(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows((1, MAY_1, 0)))
    with pytest.raises(TableConflictError):
        second_writer.append(rows((2, MAY_1, 0)))
    assert values(open_table().read(), "id") == [1]


def test_append_rejects_incompatible_schema(open_table, rows):
    open_table().append(rows())
    with pytest.raises(TableConflictError, match="value"):
        open_table().append(rows().withColumn("value", F.lit("text")))


def test_added_column_is_null_for_existing_rows(open_table, rows):
    open_table().append(rows((1, MAY_1, 0)))
    open_table().append(rows((2, MAY_1, 0)).withColumn("remark", F.lit("new")))
    assert values(open_table().read(), "id", "remark") == [(1, None), (2, "new")]


def test_appends_can_be_read_incrementally_after_compaction(open_table, rows):
    for version in range(5):
        assert open_table().version == version
        open_table().append(rows((version, MAY_1, 0)))
    table = open_table()
    table.compact()
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert values(table.appended_since(3), "id") == [3, 4]


def test_append_new_skips_existing_keys(open_table, rows):
    append_new(open_table(), rows((1, MAY_1, 0), (1, MAY_1, 0), (2, JUNE_1, 0)), ["id"])
    inserted_df = append_new(
        open_table(), rows((1, MAY_1, 0), (2, JUNE_1, 0), (3, MAY_2, 0)), ["id"]
    )
    append_new(open_table(), rows(), ["id"])
    assert values(inserted_df, "id") == [3]
    assert values(open_table().read(), "id") == [1, 2, 3]


def test_merge_keeps_highest_precedence_row_per_key(open_table, rows):
    open_table().replace(
        rows((1, MAY_1, 5), (2, MAY_1, 5), (3, MAY_2, 5), (4, JUNE_1, 5))
    )
    source_df = rows((1, MAY_1, 7), (1, MAY_1, 6), (2, MAY_1, 4), (9, MAY_1, 1))
    merged_df = merge(open_table(), source_df, ["id"], ["value"], remember=["value"])
    assert values(merged_df, "id", "value", "merge_action") == [
        (1, 7, "updated"),
        (2, 5, "kept"),
        (3, 5, "kept"),
        (4, 5, "kept"),
        (9, 1, "inserted"),
    ]
    assert values(merged_df.filter("id IN (1, 9)"), "previous_value") == [None, 5]
    assert values(open_table().read()) == values(merged_df, "id", "seen", "value")


def test_merge_into_unpartitioned_table_matches_keys_across_dates(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "things"))
    merge(table, rows((1, MAY_1, 1), (2, JUNE_1, 1)), ["id"], ["value"])
    merged_df = merge(table, rows((2, None, 2)), ["id"], ["value"])
    assert values(merged_df) == [(1, MAY_1, 1, "kept"), (2, None, 2, "updated")]


@pytest.mark.parametrize("dated_by", [None, "seen"])
def test_sorted_table_writes_sorted_files_and_reads_in_order(
    spark, tmp_path, rows, dated_by
):
    table = Table(spark, str(tmp_path / "things"), dated_by, "month", sorted_by="seen")
    table.replace(
        rows((3, at("2024-05-09"), 0), (1, MAY_1, 0), (2, MAY_2, 0)).coalesce(1)
    )
    assert [row.id for row in table.read().collect()] == [1, 2, 3]
    table.append(rows((4, JUNE_1, 0), (0, at("2024-04-01"), 0)))
    assert [row.id for row in table.read_in_order().collect()] == [0, 1, 2, 3, 4]


def test_aligned_tables_inherit_partition_grain_of_first_table(spark, tmp_path, rows):
    ticks_df = rows((1, MAY_2, 0)).withColumnRenamed("seen", "received_at")
    Warehouse(spark, str(tmp_path), "month").table("ticks").append(ticks_df)
    tables = Warehouse(spark, str(tmp_path), "day").aligned_tables(
        "ticks", "late_ticks"
    )
    assert [table.grain for table in tables] == ["month", "month"]
