"""Helpers for applying vectorised functions to a DataFrame's text in size-bounded chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.frames import carried

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Longer texts are processed in segments of about this many characters. Splits happen at the start
# of a whitespace run, so no word or pre-token spans two segments.
PIECE_LENGTH = 1 << 19
_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    Several copies of each batch are held off-heap. Spark reads the setting only when a job runs,
    so it has to remain set; it does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def chunk_bounds(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``size`` bytes or list items. A value is never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(values)])


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list items."""
    return (values[start:end] for start, end in chunk_bounds(values, size))


def segment_bounds(text: str) -> Iterator[tuple[int, int]]:
    """Yield the character range of each segment of a text, splitting only at whitespace."""
    start = 0
    while boundary := _SPLIT_PATTERN.search(text, start + PIECE_LENGTH):
        yield start, boundary.start()
        start = boundary.start()
    yield start, len(text)


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' segments, in order, and their source rows. Texts must not be null."""
    if pc.binary_length(texts).to_numpy().max(initial=0) <= PIECE_LENGTH:
        return texts, np.arange(len(texts))
    segments = pa.array(
        [[text[i:j] for i, j in segment_bounds(text)] for text in texts.to_pylist()]
    )
    return segments.flatten(), segments.value_parent_indices().to_numpy()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string array and the offsets of its values."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def map_values(
    rows: DataFrame,
    value: Column,
    func: Callable[[pa.Array], Sequence],
    output_schema: str,
    keep: Sequence[str],
    chunk_size: int | None = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``value``, returning the ``keep`` and output columns for each input row.

    ``func`` takes a chunk of values and returns one array or list per field of the DDL string
    ``output_schema``. An output replaces a ``keep`` column of the same name; other columns are not
    read. If ``chunk_size`` is None, Spark's batches are passed to ``func`` whole.
    """
    output_fields = StructType.fromDDL(output_schema)
    keep_cols = carried(keep, output_fields.names)
    schema = StructType([*rows.select(*keep_cols).schema, *output_fields])
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_range = [(0, len(batch))]
            for start, end in (
                chunk_bounds(batch.columns[-1], chunk_size)
                if chunk_size
                else full_range
            ):
                *passthrough, values = batch[start:end].columns
                outputs = [
                    pa.array(*args) for args in zip(func(values), types, strict=True)
                ]
                yield pa.record_batch([*passthrough, *outputs], names)
        # Workers are reused across tasks and would otherwise retain their largest batch's memory.
        pa.default_memory_pool().release_unused()

    limit_batch_size(rows.sparkSession)
    source = rows.select(*keep_cols, value).toDF(
        *(f"c{n}" for n in range(len(keep_cols) + 1))
    )
    return source.mapInArrow(process_batches, schema)
