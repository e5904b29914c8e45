"""SimHash near-duplicate detection using an exact Hamming distance join on a Gray-order index.

Texts are read once and never shuffled. Fingerprints are deduplicated, so a group of identical
documents becomes a single point. The distinct points are range-partitioned by Gray rank into
partitions of similar size. A range index routes each point only to partitions that could contain a
neighbour, and each partition is searched with a local index. Tasks emit edges as a spanning forest
rather than as all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise, repeat, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_values
from tickloom.llm.components import (
    EDGE_SCHEMA,
    build_spanning_forest,
    with_component_id,
)
from tickloom.llm.frames import (
    broadcast_if_small,
    column,
    get_group_representatives,
    with_salt,
    checkpoint,
    clean_text_column,
)
from tickloom.llm.gray_index import GrayIndex, gray_rank, gray_rank_column

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 256

# Quantiles are doubles, which preserve all but the lowest 11 bits of a rank.
_INEXACT_BITS = 11


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the 64-bit SimHash ``fingerprint`` of each full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles, including duplicates; a tie clears it. Text with too
    few words is treated as one shingle, and null text or text without words has fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in encoded), "<i8"
            )
        ]

    return map_values(
        docs, clean_text_column(text_col), hash_batch, "fingerprint bigint", keep
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each connected
    component is identified by its smallest ID. Null and empty texts are linked like any other. Each
    ID must map to a single text, and duplicate rows get the same result. Rows with a null ID are
    never linked and have a null component. No other column of ``docs`` is read.
    """
    texts = docs.select(column(id_col).cast("bigint"), column(text_col)).toDF(
        "doc_id", "text"
    )
    fingerprints = with_salt(
        checkpoint(compute_fingerprints(texts, shingle_words)), "doc_id"
    )
    groups = checkpoint(
        get_group_representatives(
            fingerprints.dropna(subset="doc_id"), ["fingerprint"], "doc_id"
        )
    )
    points = groups.filter("once").select(F.col("leader").alias("node"), "fingerprint")
    groups = with_component_id(
        groups, "leader", checkpoint(find_hamming_edges(points, max_distance))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    members = fingerprints.join(groups, ["fingerprint", "salt"], "left")
    return members.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster, preserving all columns.

    If several rows share that ID, only one is kept. Rows with a null ID belong to no cluster and
    are all kept.
    """
    clusters = cluster_by_simhash(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    is_representative = (F.col("doc_id") == F.col("component_id")).alias("leads")
    id_counts = (
        clusters.dropna(subset="doc_id").groupBy("doc_id", is_representative).count()
    )
    affected_ids = checkpoint(id_counts.filter(~F.col("leads") | (F.col("count") > 1)))

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), 16)
        return docs.join(ids, docs[id_col] == ids["doc_id"], how)

    unaffected_docs = join_on_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("leads")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        join_on_ids(repeated_ids, "left_semi").dropDuplicates([id_col])
    )


def find_hamming_edges(
    points: DataFrame, max_distance: int, range_points: int = 1 << 18
) -> DataFrame:
    """Return edges connecting all points within a Hamming distance of ``max_distance``.

    ``points`` has one ``node`` per distinct ``fingerprint``. Each task holds one range in memory
    (``range_points`` points on average, at most about twice that) and probes it with points
    streamed from other ranges.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    lower_bounds = _estimate_range_bounds(
        points, max(2 * cores, math.ceil(points.count() / range_points))
    )
    range_index = GrayIndex.of_ranges(lower_bounds)

    def route_to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _fingerprints_to_numpy(batch)
            row_idx, target = range_index.search(codes, max_distance)
            source = (lower_bounds.searchsorted(gray_rank(codes), "right") - 1)[row_idx]
            # Probe each pair of ranges in one direction only, chosen by parity to balance the load.
            mask = (source < target) == ((source + target) % 2 == 1)
            probes = batch.take(row_idx[mask]).append_column(
                "range", pa.array(target[mask], "int32")
            )
            yield probes.append_column("visits", pa.array((source != target)[mask]))

    schema = "node bigint, fingerprint bigint, range int, visits boolean"
    routed = points.select("node", "fingerprint").mapInArrow(route_to_ranges, schema)
    partitioned = routed.repartitionById(
        len(lower_bounds), "range"
    ).sortWithinPartitions("visits")
    return partitioned.mapInArrow(
        lambda batches: _join_range(batches, max_distance), EDGE_SCHEMA
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (islice(words, n, None) for n in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _estimate_range_bounds(points: DataFrame, num_ranges: int) -> np.ndarray:
    """Estimate each range's lowest Gray rank. Accuracy affects partition skew, not correctness.

    Each range starts at the rank with the most trailing zero bits between two quantiles. Its codes
    then share a longer prefix than if it started at a quantile, which cuts the number of probes
    from other ranges by up to half.
    """
    rank = F.shiftrightunsigned(gray_rank_column(F.col("fingerprint")), _INEXACT_BITS)
    probs = [(n + 0.5) / num_ranges for n in range(num_ranges)]
    quantiles = points.select(rank.alias("rank")).approxQuantile(
        "rank", probs, 0.1 / num_ranges
    )
    boundaries = starmap(
        _most_aligned_boundary, pairwise(sorted(set(map(int, quantiles))))
    )
    return np.array([0, *boundaries], np.uint64) << _INEXACT_BITS


def _most_aligned_boundary(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    trailing_zeros = (low ^ high).bit_length() - 1
    return high >> trailing_zeros << trailing_zeros


def _fingerprints_to_numpy(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return points["fingerprint"].to_numpy().view(np.uint64)


def _join_range(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index a range's own points, which are sorted first, and probe with all points routed to it."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["visits"].true_count:
            break
    if not buffered or buffered[0]["visits"][0].as_py():
        return
    build_side = pa.Table.from_batches(buffered).filter(~pc.field("visits"))
    build_side = build_side.take(
        gray_rank(_fingerprints_to_numpy(build_side)).argsort()
    )
    index = GrayIndex.of_codes(_fingerprints_to_numpy(build_side))
    nodes = build_side["node"].to_numpy()
    for batch in chain(buffered, batches):
        for offset in range(0, len(batch), _PROBE_BATCH_SIZE):
            probes = batch.slice(offset, _PROBE_BATCH_SIZE)
            probe_idx, match_idx = index.search(
                _fingerprints_to_numpy(probes), max_distance
            )
            if len(
                edges := build_spanning_forest(
                    probes["node"].to_numpy()[probe_idx], nodes[match_idx]
                )
            ):
                yield edges
