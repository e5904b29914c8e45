"""Byte-level BPE encoding, using a pair occurrence index, and decoding.

Instead of merging word by word, a task indexes where each mergeable pair occurs in its partition.
It then processes the ranks present in ascending order, merges all occurrences of a rank in one
vectorised step, and indexes the resulting pairs by rank. A large partition is indexed in blocks
of at most ``block_bytes``, which bounds memory use without affecting the token ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    iter_chunks,
    to_list_array,
    map_values,
)
from tickloom.llm.frames import column, clean_text_column
from tickloom.llm.vocabulary import END, NO_RANK, Vocabulary, drop_overlapping_positions

BLOCK_BYTES = 4 << 20

_TOMBSTONE = -1


class PairIndex:
    """Symbol sequences stored as a doubly linked list, with pair positions indexed by merge rank.

    Entries invalidated by a merge are deleted lazily: they stay in the index and are skipped as
    stale when their rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, symbols: np.ndarray) -> None:
        self._vocabulary = vocabulary
        self._symbols = symbols
        indices = np.arange(len(symbols))
        self._before = np.roll(indices, 1)
        self._after = np.roll(indices, -1)
        self._places: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(indices)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the remaining symbols."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _TOMBSTONE]

    def _file(self, indices: np.ndarray) -> None:
        ranks = self._vocabulary.rank_of(
            self._symbols[indices], self._symbols[self._after[indices]]
        )
        mergeable = (ranks != NO_RANK).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, indices = ranks[order], indices[order]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self._places:
                heapq.heappush(self._active_ranks, rank)
            self._places.setdefault(rank, []).append(indices[start:end])

    def _merge(self, rank: int) -> None:
        symbols, next_index = self._symbols, self._after
        left, right, merged = self._vocabulary.merges[rank].tolist()
        indices = np.concatenate(self._places.pop(rank))
        indices = indices[
            (symbols[indices] == left) & (symbols[next_index[indices]] == right)
        ]
        if not len(indices):
            return
        if left == right:
            indices = np.unique(indices)
            indices = drop_overlapping_positions(indices, next_index[indices])
        right_indices = next_index[indices]
        successors = next_index[right_indices]
        symbols[indices], symbols[right_indices] = merged, _TOMBSTONE
        next_index[indices], self._before[successors] = successors, indices
        self._file(np.concatenate([self._before[indices], indices]))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each text without a shuffle, returning the ``keep`` columns and ``token_ids``.

    No tokens are added, and there is no truncation or padding; special token strings map to their
    ids. A null or empty text gives an empty list. Duplicate rows are each encoded, and a ``keep``
    column named ``token_ids`` is replaced.
    """

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(vocabulary, texts)]

    return map_values(
        docs,
        clean_text_column(text_col),
        encode_chunk,
        "token_ids array<int>",
        keep,
        block_bytes,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each list of ids without a shuffle, returning the ``keep`` columns and ``decoded``.

    Special tokens decode to their strings. Null and unknown ids are skipped, a null list gives an
    empty string, and invalid UTF-8 becomes U+FFFD. A ``keep`` column named ``decoded`` is replaced.
    """

    def decode_chunk(ids: pa.Array) -> list[pa.Array]:
        return [decode_ids(vocabulary, ids)]

    ids = F.coalesce(column(ids_col), F.array().cast("array<int>"))
    return map_values(df, ids, decode_chunk, "decoded string", keep)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task, not two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(vocabulary, texts)
        return [
            ids,
            pa.concat_arrays(
                decode_ids(vocabulary, chunk) for chunk in iter_chunks(ids)
            ),
        ]

    schema = "token_ids array<int>, decoded string"
    return map_values(
        docs, clean_text_column(text_col), encode_and_decode, schema, keep, block_bytes
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode one block of texts into lists of token ids."""
    pretokens = vocabulary.pretokenizer.split(texts)
    data, offsets = to_byte_buffer(pretokens.distinct)
    symbols = vocabulary.sequences(data, offsets)
    for index, token_id in vocabulary.specials_among(pretokens.distinct).items():
        token_symbols = symbols[offsets[index] + index : offsets[index + 1] + index]
        token_symbols[0], token_symbols[1:] = token_id, _TOMBSTONE
    symbols = PairIndex(vocabulary, symbols).merge_all()
    ends = np.flatnonzero(symbols == END)
    encoded = to_list_array(
        symbols[symbols != END], np.append(0, ends - np.arange(len(ends)))
    )
    ordered_ids = encoded.take(pretokens.uses)
    return to_list_array(
        ordered_ids.values, ordered_ids.offsets.to_numpy()[pretokens.offsets]
    )


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode one block of token id lists into texts."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    id_offsets = id_lists.offsets.to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    data, offsets = to_byte_buffer(vocabulary.spellings.take(valid_ids))
    texts = to_binary_array(data, offsets[id_offsets - id_offsets[0]])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])
