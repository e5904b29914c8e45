"""Detect benchmark contamination in training text with spaced seeds, allowing word substitutions.

A seed is the hash of the words that a fixed mask selects from a span of text. A word at one of the
mask's zeros can change without affecting the seed. Document seeds are joined to benchmark item
seeds, and each candidate match is then verified word by word.

The corpus is read once. A Bloom filter of the benchmark's seeds discards nearly all corpus seeds
map-side, so only the excerpts around candidate matches are checkpointed or shuffled. A benchmark
too large to broadcast uses a salted join, so frequently quoted items do not cause skew.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import to_list_array, map_values, lengths_to_offsets
from tickloom.llm.bloom import BloomFilter, bloom_filter
from tickloom.llm.frames import (
    broadcast_if_small,
    column,
    skew_safe_lookup,
    checkpoint,
    clean_text_column,
)
from tickloom.llm.words import (
    ALONE,
    GAP,
    JOINS,
    WordTokenizer,
    TokenizedTexts,
    mix64,
    normalize_character,
)

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_KEY_BYTES = 40

# Shorter items must match exactly, because a single substitution makes them a different text.
_MIN_FUZZY_MATCH_WORDS = 7

_EXCERPTS_SCHEMA = """excerpts array<struct<words: array<bigint>, starts: array<int>, ends: array<int>,
    seeds: array<struct<seed: bigint, place: int>>>>"""
_WORD_COLUMNS = ("words", "starts", "ends")
_OVERLAP_SPANS_SCHEMA = (
    "stretches array<struct<first: int, end: int, substituted: int>>"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` aligned words with at most ``max_substitutions`` mismatches.

    The masks must be lossless: for any placement of the substitutions, some mask avoids them all.
    Items shorter than the window must match in full and use their own masks. They allow one
    substitution if they have at least seven words, and none otherwise. Items under ``min_words``
    are skipped, as a single word is not a passage. Raise it if short items are common phrases.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    max_substitutions: int = 2
    min_words: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError(
                f"min_words must be from 1 to {self.window}, not {self.min_words}"
            )
        placements = [
            {shift + n for n, flag in enumerate(mask) if flag == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"every mask misses a window with substitutions at {mismatches}"
                )

    def substitutions(self, item_length: int) -> int:
        """Return the number of substitutions allowed per window for an item of this length."""
        if item_length >= self.window:
            return self.max_substitutions
        return (
            min(self.max_substitutions, 1)
            if item_length >= _MIN_FUZZY_MATCH_WORDS
            else 0
        )

    def masks_for(self, item_length: int) -> set[str]:
        """Return lossless masks for an item of this length."""
        if item_length >= self.window:
            return set(self.masks)
        if item_length < self.min_words:
            return set()
        if not self.substitutions(item_length):
            return {"1" * item_length}
        all_ones = "1" * _MIN_FUZZY_MATCH_WORDS
        return {
            f"{all_ones[:n]}0{all_ones[n + 1 :]}".strip("0")
            for n in range(len(all_ones))
        }

    def stretches(
        self, is_match: np.ndarray, item_length: int
    ) -> list[tuple[int, int, int]]:
        """Merge matching windows into word spans of (start, end, substitution count)."""
        window = min(self.window, item_length)
        min_matches = window - self.substitutions(item_length)
        prefix_sums = lengths_to_offsets(is_match)
        hits = np.flatnonzero(
            prefix_sums[window:] - prefix_sums[:-window] >= min_matches
        )
        spans = []
        for run in (
            np.split(hits, np.flatnonzero(np.diff(hits) > window) + 1)
            if len(hits)
            else ()
        ):
            match_positions = run[0] + np.flatnonzero(
                is_match[run[0] : run[-1] + window]
            )
            start = int(match_positions[0])
            end = int(match_positions[-1]) + 1
            spans.append((start, end, end - start - len(match_positions)))
        return spans


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document span that overlaps a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (code point offsets into the
    document, end exclusive), ``n_words`` and ``n_substituted``. Words are runs of letters and
    digits, or single East Asian characters. Matching ignores case and accents.

    Null and empty texts never match, and the result is empty if either input is. Duplicate rows
    are reported once, and null ids are preserved. Other columns are not read.
    """
    return _compute_overlaps(docs, benchmark, seeds, id_col, text_col).drop("doc")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds an overlap, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds, id_col, text_col)
    contaminated = broadcast_if_small(
        checkpoint(overlaps.select("doc").distinct()), _KEY_BYTES
    )
    return docs.join(
        contaminated,
        _row_key(docs[id_col], docs[text_col]) == contaminated["doc"],
        "left_anti",
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_col: str,
    text_col: str,
) -> DataFrame:
    items = _extract_excerpts(
        benchmark, "item_id", "text", seeds, range(seeds.window + 1)
    )
    items = items.withColumnRenamed("row", "item")
    item_seeds = items.select("item", F.inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    seed_filter = bloom_filter(item_seeds.select("seed"))
    # Hash the corpus only with the masks that the benchmark's item lengths require.
    (lengths,) = items.agg(
        F.collect_set(F.least(F.size("words"), F.lit(seeds.window)))
    ).first()
    candidates = _extract_excerpts(docs, id_col, text_col, seeds, lengths, seed_filter)
    candidates = candidates.withColumnRenamed("row", "doc")

    doc_seeds = candidates.select("doc", "excerpt", F.inline("seeds"))
    hits = skew_safe_lookup(
        doc_seeds, item_seeds, "seed", _KEY_BYTES + 16, spread_by="doc"
    )
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments = hits.groupBy("doc", "excerpt", "item", shift).agg(
        (F.min("place") - seeds.window).alias("first"),
        (F.max("place") + seeds.window).alias("end"),
    )
    item_words = items.select("item", F.col("words").alias("item_words"))
    return _verify_alignments(
        alignments.join(candidates.drop("seeds"), ["doc", "excerpt"]), item_words, seeds
    )


def _verify_alignments(
    alignments: DataFrame, item_words: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Compare the words within a window of the seed hits; every matching window contains a hit."""
    start = F.greatest("first", "shift", F.lit(0))
    slices = {
        name: F.slice(name, start + 1, F.col("end") - start) for name in _WORD_COLUMNS
    }
    item_bytes = _KEY_BYTES + 8 * F.size("item_words")
    aligned = skew_safe_lookup(
        alignments.withColumns(slices), item_words, "item", item_bytes, "doc"
    )
    item_slice = F.slice("item_words", start - F.col("shift") + 1, F.size("words"))
    is_match = F.array_compact(
        F.zip_with("words", item_slice, lambda left, right: left == right)
    )

    def find_spans(comparisons: pa.Array) -> list[list]:
        return [
            [
                seeds.stretches(np.array(c["agrees"]), c["words"])
                for c in comparisons.to_pylist()
            ]
        ]

    comparison = F.struct(is_match.alias("agrees"), F.size("item_words").alias("words"))
    keep = ("doc", "item", "starts", "ends")
    spans = map_values(
        aligned, comparison, find_spans, _OVERLAP_SPANS_SCHEMA, keep, chunk_size=None
    )
    return spans.select(*keep, F.inline("stretches")).select(
        "doc",
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.get("starts", "first").alias("start"),
        F.get("ends", F.col("end") - 1).alias("end"),
        (F.col("end") - F.col("first")).alias("n_words"),
        F.col("substituted").alias("n_substituted"),
    )


def _row_key(row_id: Column, text: Column) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(row_id.alias("id"), F.xxhash64(text).alias("text_hash"))


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return JOINS if unicodedata.category(character).startswith("M") else GAP
    return ALONE if unicodedata.east_asian_width(character) == "W" else JOINS


def _extract_excerpts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    seeds: SpacedSeeds,
    item_lengths: Iterable[int],
    seed_filter: BloomFilter | None = None,
) -> DataFrame:
    """Checkpoint the words within a window of the seeds that pass ``seed_filter``.

    Without a filter, each excerpt is a whole text.
    """
    tokenizer = WordTokenizer(_classify_character, normalize_character)
    masks = sorted(set().union(*map(seeds.masks_for, item_lengths)))

    def process_chunk(texts: pa.Array) -> list[pa.Array]:
        words = tokenizer.split(texts.to_pylist())
        return [
            _slice_seed_windows(
                words, *_filter_seeds(words, seeds, masks, seed_filter), seeds.window
            )
        ]

    keyed = df.select(_row_key(column(id_col), column(text_col)), column(text_col))
    excerpts = map_values(
        keyed.toDF("row", "text"),
        clean_text_column("text"),
        process_chunk,
        _EXCERPTS_SCHEMA,
        ["row"],
    )
    exploded = excerpts.select(
        "row", F.posexplode("excerpts").alias("excerpt", "content")
    )
    return checkpoint(
        exploded.select("row", "excerpt", "content.*").dropDuplicates(
            ["row", "excerpt"]
        )
    )


def _hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash that starts at each word position."""
    seeds = np.full(
        max(len(word_hashes) - len(mask) + 1, 0), int(mask[-64:], 2), np.uint64
    )
    for shift, flag in enumerate(mask):
        if flag == "1":
            seeds *= _HASH_MULTIPLIER
            seeds += word_hashes[shift : shift + len(seeds)]
    return mix64(seeds)


def _filter_seeds(
    words: TokenizedTexts,
    seeds: SpacedSeeds,
    masks: list[str],
    seed_filter: BloomFilter | None,
) -> np.ndarray:
    """Return the positions and hashes of the seeds that pass ``seed_filter``, sorted by position.

    Seeds that cross a text boundary are dropped. Without a filter, the texts are benchmark items,
    and each keeps only the seeds from the masks for its length.
    """
    rows = words.rows()
    selected = [np.empty((2, 0), np.int64)]
    lengths = np.minimum(np.diff(words.offsets), seeds.window)
    for mask in masks:
        hashes = _hashes(words.hashes, mask)
        if seed_filter:
            positions = seed_filter.survivors(hashes)
        else:
            uses_mask = np.array(
                [mask in seeds.masks_for(n) for n in range(seeds.window + 1)]
            )
            positions = np.flatnonzero(uses_mask[lengths][rows[: len(hashes)]])
        positions = positions[rows[positions] == rows[positions + len(mask) - 1]]
        selected.append(np.stack([positions, hashes[positions].view(np.int64)]))
    selected = np.concatenate(selected, axis=1)
    return selected[:, selected[0].argsort(kind="stable")]


def _slice_seed_windows(
    words: TokenizedTexts, positions: np.ndarray, hashes: np.ndarray, window: int
) -> pa.Array:
    """Return the excerpts of each text, merging seed windows that overlap or are adjacent."""
    rows = words.offsets.searchsorted(positions, "right") - 1
    starts = np.maximum(positions - window, words.offsets[rows])
    ends = np.minimum(positions + window, words.offsets[rows + 1])
    is_new_excerpt = (np.diff(rows, prepend=-1) > 0) | (starts > np.roll(ends, 1))
    seed_offsets = np.append(np.flatnonzero(is_new_excerpt), len(positions))
    rows = rows[is_new_excerpt]
    starts = starts[is_new_excerpt]
    ends = ends[seed_offsets[1:] - 1]

    offsets = lengths_to_offsets(ends - starts)
    word_indices = np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], ends - starts
    )
    text_starts = np.repeat(words.origins[rows], ends - starts)
    relative_positions = (positions - np.repeat(starts, np.diff(seed_offsets))).astype(
        np.int32
    )
    seeds = pa.StructArray.from_arrays([hashes, relative_positions], ["seed", "place"])
    fields = [
        to_list_array(words.hashes[word_indices].view(np.int64), offsets),
        to_list_array(
            (words.starts[word_indices] - text_starts).astype(np.int32), offsets
        ),
        to_list_array(
            (words.ends[word_indices] - text_starts).astype(np.int32), offsets
        ),
        to_list_array(seeds, seed_offsets),
    ]
    excerpts = pa.StructArray.from_arrays(fields, [*_WORD_COLUMNS, "seeds"])
    return to_list_array(excerpts, rows.searchsorted(np.arange(len(words.offsets))))
