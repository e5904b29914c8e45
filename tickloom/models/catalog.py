"""Catalog of data models, their dependencies and their materializations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.forecasting.validation import build_validated_forecast
from tickloom.functions.clock import utc_now
from tickloom.models.daily import clean_daily, clean_sentiment, daily_fact
from tickloom.models.intraday import intraday_fact
from tickloom.sources.inputs import TableSource


@dataclass(frozen=True)
class Model:
    """A transformation of input tables. If ``stamped`` is set, it also receives the build time."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    materialized: str
    date_column: str
    stamped: bool = False

    def make(
        self, read_table: Callable[[str], DataFrame], build_time: datetime
    ) -> DataFrame:
        tables = [read_table(name) for name in self.inputs]
        return (
            self.function(*tables, build_time)
            if self.stamped
            else self.function(*tables)
        )


# Listed in dependency order: every model comes after its inputs.
MODELS = {
    "clean_daily": Model(clean_daily, ("raw_daily",), "view", "trade_date"),
    "clean_sentiment": Model(clean_sentiment, ("raw_sentiment",), "view", "trade_date"),
    "daily_fact": Model(
        daily_fact, ("clean_daily", "clean_sentiment"), "table", "trade_date"
    ),
    "intraday_fact": Model(intraday_fact, ("raw_intraday",), "table", "snapshot_date"),
    "forecast": Model(
        build_validated_forecast,
        ("daily_fact", "intraday_fact"),
        "table",
        "prediction_date",
        stamped=True,
    ),
}
VIEWS = tuple(name for name, model in MODELS.items() if model.materialized == "view")
STORED_MODELS = tuple(name for name in MODELS if name not in VIEWS)


class DerivedModels:
    """Derives models directly from raw tables as lazily evaluated DataFrames.

    Tables are looked up by name, as in a warehouse, so reports can read from either source.
    """

    def __init__(self, raw: TableSource, build_time: datetime | None = None) -> None:
        self._raw = raw
        self._build_time = build_time or utc_now()
        self._plans: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        if name in MODELS:
            return all(map(self.has, MODELS[name].inputs))
        return self._raw.has(name)

    def read(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._raw.read(name)
        if name not in self._plans:
            self._plans[name] = MODELS[name].make(self.read, self._build_time)
        return self._plans[name]
