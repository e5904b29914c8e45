"""Build the models in dependency order and run their data quality tests."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import MissingTableError
from tickloom.models.catalog import MODELS, STORED_MODELS, VIEWS, DerivedModels
from tickloom.quality.results import CheckResults
from tickloom.quality.suites import model_test_results
from tickloom.runtime import run_concurrently, union_all
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource

# Models in the same stage do not depend on each other, so they are built concurrently.
_STAGES = (VIEWS, ("daily_fact", "intraday_fact"), ("forecast",))


@dataclass(frozen=True)
class BuildResult:
    """The built models, keyed by name, and their test results."""

    models: dict[str, DataFrame]
    tests: CheckResults

    def summary(self) -> DataFrame:
        """Return one row per model with its row and symbol counts, date range and failure count."""
        return union_all(map(self._summary_of, self.models))

    def _summary_of(self, name: str) -> DataFrame:
        model, df = MODELS[name], self.models[name]
        symbol_count = (
            F.count_distinct("symbol") if "symbol" in df.columns else F.lit(None)
        )
        failure_count = sum(result["model"] == name for result in self.tests.failures())
        return df.agg(
            F.lit(name).alias("model"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
            symbol_count.cast("bigint").alias("symbol_count"),
            F.min(model.date_column).alias("first_date"),
            F.max(model.date_column).alias("last_date"),
            F.lit(failure_count).cast("bigint").alias("failed_tests"),
        )


def register_view(raw_source: TableSource, name: str) -> DataFrame:
    """Register a model as a temporary view, without writing data, and return its DataFrame."""
    df = DerivedModels(raw_source).read(name)
    df.createOrReplaceTempView(name)
    return df


def require_built(warehouse: Warehouse, *models: str) -> None:
    """Raise ``MissingTableError`` if any of the models has not been materialized yet."""
    for model in models:
        if not warehouse.has(model):
            raise MissingTableError(
                f"{model} does not exist yet: run a full build first"
            )


def _resolve_source(
    name: str, raw_source: TableSource, warehouse: Warehouse
) -> TableSource:
    return warehouse if name in STORED_MODELS else DerivedModels(raw_source)


def _require_inputs(
    raw_source: TableSource, warehouse: Warehouse, select: Collection[str]
) -> None:
    """Raise unless every dependency of the selected models exists or is also selected."""
    if not select or not set(select) <= set(MODELS):
        raise ValueError(f"select one or more of {list(MODELS)}, not {list(select)}")
    for name in select:
        for upstream in MODELS[name].inputs:
            if upstream not in select and not _resolve_source(
                upstream, raw_source, warehouse
            ).has(upstream):
                raise MissingTableError(
                    f"{name} is built from {upstream}, which does not exist"
                )


def materialize(
    raw_source: TableSource,
    warehouse: Warehouse,
    build_time: datetime,
    select: Collection[str] = tuple(MODELS),
) -> dict[str, DataFrame]:
    """Materialize the selected models (all by default), reusing unselected upstream tables.

    Each table is replaced atomically, so an interrupted build can safely be rerun.
    """
    _require_inputs(raw_source, warehouse, select)
    built: dict[str, DataFrame] = {}

    def read_input(name: str) -> DataFrame:
        return (
            built[name]
            if name in built
            else _resolve_source(name, raw_source, warehouse).read(name)
        )

    def build_model(name: str) -> DataFrame:
        if name in VIEWS:
            return register_view(raw_source, name)
        return warehouse.table(name).replace(MODELS[name].make(read_input, build_time))

    for stage in _STAGES:
        names = [name for name in stage if name in select]
        dfs = run_concurrently(
            warehouse.spark, *(partial(build_model, name) for name in names)
        )
        built.update(zip(names, dfs, strict=True))
    return built


def check_models(
    models: dict[str, DataFrame], warehouse: Warehouse, checked_at: datetime
) -> CheckResults:
    """Run the tests for the given models and add the results to ``model_tests``."""
    return CheckResults.of(model_test_results(models)).store(
        warehouse.table("model_tests"), checked_at
    )


def build(
    raw_source: TableSource,
    warehouse: Warehouse,
    build_time: datetime,
    select: Collection[str] = tuple(MODELS),
) -> BuildResult:
    """:func:`materialize` and test the models. Failed tests do not drop data or abort the build."""
    models = materialize(raw_source, warehouse, build_time, select)
    return BuildResult(models, check_models(models, warehouse, build_time))
