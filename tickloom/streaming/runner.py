"""Configure and start Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries with a shared input source, warehouse and trigger.

    With a trigger interval such as ``every="1 minute"``, queries keep running. Without one, they
    process the available data and stop. On restart, they resume from their checkpoint.
    """

    inputs: InputSource
    warehouse: Warehouse
    every: str | None = None

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each micro-batch to ``process_batch``. An uncommitted batch is replayed on restart."""
        return self._start(
            name, df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        )

    def to_files(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append rows exactly once to a Parquet file sink, readable with :meth:`read_files`."""
        writer = df.writeStream.format("parquet")
        return self._start(
            name, writer.option("path", self.warehouse.stream_output(name))
        )

    def read_files(self, name: str) -> DataFrame:
        """Read the committed output of a :meth:`to_files` stream."""
        return self.warehouse.spark.read.parquet(self.warehouse.stream_output(name))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.warehouse.checkpoint(name)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
