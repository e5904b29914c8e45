"""Exact BPE token counts using vectorised merges.

The distinct pre-tokens of a batch are stored in one ragged array. Each iteration merges the
lowest-ranked pair of every pre-token at once. Pre-tokens with no mergeable pair left record their
final symbol count and leave the active set. Per-document token id lists are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.batches import to_byte_buffer, map_values, lengths_to_offsets
from tickloom.llm.frames import clean_text_column
from tickloom.llm.vocabulary import NO_RANK, Vocabulary, drop_overlapping_positions

_STALE = -1


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Both
    counts are zero for null or empty text. Duplicate rows are counted separately, and ``keep``
    columns named like the output columns are overwritten. Does not shuffle.
    """

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        return [
            pc.binary_length(texts).to_numpy(),
            count_batch_tokens(vocabulary, texts),
        ]

    output_schema = "n_bytes bigint, n_tokens bigint"
    return map_values(
        docs,
        clean_text_column(text_col),
        compute_counts,
        output_schema,
        keep,
        batch_bytes,
    )


def count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text in a batch."""
    pretokens = vocabulary.pretokenizer.split(texts)
    data, offsets = to_byte_buffer(pretokens.distinct)
    # A sequence takes one iteration per distinct merge, so split at boundaries no merge can cross.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_counts = _count_merged_symbols(
        vocabulary, vocabulary.sequences(data, boundaries), np.diff(boundaries) + 1
    )
    counts = np.diff(
        lengths_to_offsets(segment_counts)[boundaries.searchsorted(offsets)]
    )
    counts[list(vocabulary.specials_among(pretokens.distinct))] = 1
    return np.diff(lengths_to_offsets(counts[pretokens.uses])[pretokens.offsets])


def _count_merged_symbols(
    vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count each sequence's symbols after all merges; ``lengths`` include the end sentinel."""
    counts = np.zeros(len(lengths), np.int64)
    active_indices = np.arange(len(lengths))
    ranks = vocabulary.rank_of(symbols, np.roll(symbols, -1))
    while len(active_indices):
        starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        can_merge = min_ranks != NO_RANK
        counts[active_indices[~can_merge]] = lengths[~can_merge] - 1

        keep_mask = np.repeat(can_merge, lengths)
        positions = np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        positions = drop_overlapping_positions(positions, positions + 1)
        symbols[positions] = vocabulary.merges[ranks[positions], 2]
        ranks[positions], keep_mask[positions + 1] = _STALE, False
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)[can_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active_indices = active_indices[can_merge]

        merged_positions = np.flatnonzero(ranks == _STALE)
        for left in (merged_positions - 1, merged_positions):
            ranks[left] = vocabulary.rank_of(symbols[left], symbols[left + 1])
    return counts
