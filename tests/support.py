"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.runtime import create_literal_df
from tickloom.sources.schemas import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat


def frame(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def append_input_file(
    input_dir: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars if exactly one column is requested."""
    rows = sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def run_sql(sql: str, input_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, input_dir: Path | str) -> None:
    """Assert that schema and rows match DuckDB's, with a float tolerance for summation order."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(sql, input_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, (value, expected_value) in enumerate(pairs):
            assert _values_match(
                value, expected_value
            ), f"{name}={value} in {expected.slice(i, 1).to_pylist()}"
