"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.words import mix64

_NUM_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives; overfilling only adds false positives."""

    words: np.ndarray

    def survivors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for _ in range(_NUM_PROBES):
            word_indices, masks = _word_indices_and_masks(hashes, len(self.words))
            hits = np.flatnonzero(self.words[word_indices] & masks != 0)
            indices = indices[hits]
            hashes = mix64(hashes[hits])
        return indices


def bloom_filter(hashes: DataFrame, max_bytes: int = 32 << 20) -> BloomFilter:
    """Build a filter from a single bigint column, using 64 bits per hash up to ``max_bytes``."""
    num_words = 1 << min(hashes.count(), max_bytes // 16).bit_length()

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for _ in range(_NUM_PROBES):
                word_indices, masks = _word_indices_and_masks(values, num_words)
                yield pa.record_batch(
                    {"word": word_indices, "bits": masks.view(np.int64)}
                )
                values = mix64(values)

    by_word = hashes.mapInArrow(compute_bitmasks, "word bigint, bits bigint").groupBy(
        "word"
    )
    nonzero_words = by_word.agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(words)


def _word_indices_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 16 & num_words - 1).view(np.int64), np.uint64(1) << (hashes >> 58)
