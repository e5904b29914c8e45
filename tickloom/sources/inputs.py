"""Batch and streaming readers for the input folder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import create_literal_df
from tickloom.sinks.files import FileStore
from tickloom.sources.schemas import SCHEMAS


class TableSource(Protocol):
    """Interface for reading tables by name from an input folder or a warehouse."""

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class InputSource:
    """A read-only folder with one ``<table>.parquet`` file or subfolder per input table.

    ``files_per_batch`` limits the number of files in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000

    def has(self, name: str) -> bool:
        return name in SCHEMAS and FileStore(self.spark, self.folder).exists(
            f"{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it is missing."""
        if self.has(name):
            return self.read(name)
        return create_literal_df(self.spark, [], SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # A plain path must be a folder, whereas a glob pattern can also match a single file.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{{{name}.parquet}}")
