"""Generic data tests that can be declared for any table and column.

A test passes when :meth:`failing_rows` is empty. Nulls pass every test except :func:`not_null`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import union_all


@dataclass(frozen=True)
class RowRule:
    """A row-level data test. ``fails`` builds the predicate that matches failing rows."""

    name: str
    column: str
    fails: Callable[[], Column]

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


@dataclass(frozen=True)
class UniqueRule:
    """A test that ``column`` is unique within each group defined by the ``per`` columns."""

    column: str
    per: tuple[str, ...] = ()
    name: str = "unique"

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return one row per duplicate key, with its row count in ``copies``."""
        return (
            df.filter(F.col(self.column).isNotNull())
            .groupBy(*self.per, self.column)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )


Rule = RowRule | UniqueRule


def not_null(column: str) -> RowRule:
    return RowRule("not_null", column, lambda: F.col(column).isNull())


def accepted_values(column: str, values: Sequence) -> RowRule:
    return RowRule("accepted_values", column, lambda: ~F.col(column).isin(*values))


def value_range(column: str, min_value: float, max_value: float) -> RowRule:
    return RowRule(
        "value_range", column, lambda: ~F.col(column).between(min_value, max_value)
    )


def unique(column: str, *per: str) -> UniqueRule:
    return UniqueRule(column, per)


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``status``.

    All row rules and the first uniqueness rule are evaluated in a single scan.
    """

    def build_result(rule: Rule, failure_count: Column) -> Column:
        return F.struct(
            F.lit(rule.name).alias("test_name"),
            F.lit(rule.column).alias("column_name"),
            failure_count.alias("failures"),
        )

    unique_rules = [rule for rule in rules if isinstance(rule, UniqueRule)]
    row_rules = {
        f"_rule_{i}": rule for i, rule in enumerate(rules) if isinstance(rule, RowRule)
    }
    failure_counts = [
        F.count_if(rule.fails()).alias(name) for name, rule in row_rules.items()
    ]
    results = [
        build_result(rule, F.zeroifnull(F.sum(name)))
        for name, rule in row_rules.items()
    ]
    grouped = df.groupBy()
    if unique_rules:
        grouped = df.groupBy(*unique_rules[0].per, unique_rules[0].column)
        is_duplicate = (F.col("_copies") > 1) & F.col(
            unique_rules[0].column
        ).isNotNull()
        results.append(build_result(unique_rules[0], F.count_if(is_duplicate)))
    scans = [(grouped.agg(F.count("*").alias("_copies"), *failure_counts), results)]
    scans += [
        (rule.failing_rows(df), [build_result(rule, F.count("*"))])
        for rule in unique_rules[1:]
    ]
    return (
        union_all(
            counts_df.agg(F.array(*results).alias("results"))
            for counts_df, results in scans
        )
        .selectExpr("inline(results)")
        .selectExpr("*", "IF(failures = 0, 'pass', 'fail') AS status")
    )


def run_suites(
    tables: Mapping[str, DataFrame],
    suites: Mapping[str, Sequence[Rule]],
    table_name_col: str,
) -> DataFrame:
    """Run each table's test suite and union the results, naming the table in ``table_name_col``."""
    return union_all(
        count_failures(df, suites[name]).select(F.lit(name).alias(table_name_col), "*")
        for name, df in tables.items()
    )
