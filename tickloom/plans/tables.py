"""Resolve tables and views by name across the warehouse and the input folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tickloom.errors import MissingTableError
from tickloom.history.store import HISTORY_CONFIGS, History
from tickloom.models.catalog import VIEWS, DerivedModels
from tickloom.sinks.warehouse import TABLE_NAMES, Warehouse
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import SCHEMAS
from tickloom.streaming.bars import corrected_bars, four_hour_bars
from tickloom.streaming.closing import get_open_bars


def _read_versions(model: str, warehouse: Warehouse) -> DataFrame:
    return History.of(warehouse, model).versions()


# Views over append-only tables: view name -> (source table, reader function).
_DERIVED_VIEWS = {
    **{
        config.view: (config.table, partial(_read_versions, model))
        for model, config in HISTORY_CONFIGS.items()
    },
    "four_hour_bars": ("bar_parts", four_hour_bars),
    "open_bars": ("bar_parts", get_open_bars),
    "corrected_bars": ("bar_corrections", corrected_bars),
}


@dataclass(frozen=True)
class TableCatalog:
    """Catalog of warehouse tables and their views, with a fallback to the input tables."""

    inputs: InputSource
    warehouse: Warehouse

    def has(self, name: str) -> bool:
        if name in VIEWS:
            return DerivedModels(self).has(name)
        if name in _DERIVED_VIEWS:
            return self.warehouse.has(_DERIVED_VIEWS[name][0])
        return self.warehouse.has(name) or self.inputs.has(name)

    def read(self, name: str) -> DataFrame:
        if name in VIEWS:
            return DerivedModels(self).read(name)
        if name in _DERIVED_VIEWS:
            return _DERIVED_VIEWS[name][1](self.warehouse)
        for source in (self.warehouse, self.inputs):
            if source.has(name):
                return source.read(name)
        raise MissingTableError(
            f"neither the warehouse nor the input folder holds {name}"
        )

    def names(self) -> list[str]:
        """Return the sorted names of all available tables and views."""
        return sorted(
            filter(self.has, {*TABLE_NAMES, *SCHEMAS, *VIEWS, *_DERIVED_VIEWS})
        )

    def register_views(self) -> None:
        """Register the current state of each table and view as a temp view for ``spark.sql``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
