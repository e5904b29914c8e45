"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

from __future__ import annotations

from itertools import combinations, groupby, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    FILLER_TEXT,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import values
from tickloom.llm import frames
from tickloom.llm.bloom import bloom_filter
from tickloom.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from tickloom.runtime import default_settings

QUESTION = "Which of the three old bridges over the river was rebuilt first after the big café fire"


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_overlaps(doc: list[str], item: list[str]) -> list[tuple]:
    """Return (start, end, words, substitutions) for merged 13-word windows with up to two mismatches each."""
    overlaps = []
    for offset in range(-len(item), len(doc)):
        positions = range(max(offset, 0), min(len(doc), offset + len(item)))
        matches = {n for n in positions if doc[n] == item[n - offset]}
        windows = (set(positions[n : n + 13]) for n in range(len(positions) - 12))
        covered = set().union(
            *(window for window in windows if len(window & matches) >= 11)
        )
        for is_covered, run in groupby(positions, covered.__contains__):
            if is_covered:
                run_matches = sorted(matches.intersection(run))
                start, end = run_matches[0], run_matches[-1] + 1
                span = len(" ".join([*doc[:start], ""])), len(" ".join(doc[:end]))
                overlaps.append((*span, end - start, end - start - len(run_matches)))
    return overlaps


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(6)
    items = [random_text(rng, rng.randint(13, 50)).split() for _ in range(6)] + [
        ["la", "di"] * 8
    ]
    docs = []
    for _ in range(80):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            "changed" if rng.random() < substitution_rate else word
            for word in item[rng.randrange(4) :]
        ]
        prefix, suffix = (
            random_text(rng, rng.choice([0, 1, 20])).split() for _ in range(2)
        )
        docs.append(prefix + passage * rng.randint(1, 2) + suffix)
    expected = [
        (doc_id, item_id, *overlap)
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        for overlap in reference_overlaps(doc, item)
    ]
    assert {0, 1, 2, 3} < {row[-1] for row in expected}
    doc_texts, benchmark_texts = (map(" ".join, rows) for rows in (docs, items))
    overlaps_df = find_overlaps(
        make_documents(spark, doc_texts), make_benchmark(spark, benchmark_texts)
    )
    assert values(overlaps_df) == sorted(expected)


def test_skewed_join_key_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    hits_df = spark.range(9_000).selectExpr(
        "id AS doc", "IF(id % 3 = 0, 0, id) AS item"
    )
    items_df = spark.range(3).selectExpr("id AS item")
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with default_settings(spark, large_table_conf):
        joined_df = frames.skew_safe_lookup(
            hits_df, items_df, "item", 8, spread_by="doc"
        )
        doc_ids, partition_ids = zip(
            *values(joined_df.select("doc", F.spark_partition_id())), strict=True
        )
    assert doc_ids == (0, 1, 2, *range(3, 9_000, 3))
    assert np.bincount(partition_ids).max() < 0.6 * len(doc_ids)


def test_matching_ignores_case_accents_and_punctuation_but_rejects_truncated_short_items(
    spark,
):
    short_item = "name the largest moon of this small planet"
    chinese_item = "下列哪一座古桥在大火之后最先重建"
    obfuscated = QUESTION.upper().replace("É", "E").replace(" ", "—\n")
    texts = [obfuscated, f"😀 {short_item}", f"问{chinese_item}"]
    texts += [
        short_item.replace("planet", "world"),
        "yes",
        QUESTION[:45],
        QUESTION[45:],
    ]
    texts += [
        short_item.replace("small planet", "big world"),
        short_item.removesuffix(" planet"),
    ]
    benchmark_df = make_benchmark(
        spark, [QUESTION, short_item, chinese_item, "yes", None, ""]
    )
    overlaps_df = find_overlaps(
        make_documents(spark, texts), benchmark_df.union(benchmark_df)
    )
    expected = [(0, 0, 0), (1, 1, 2), (2, 2, 1), (3, 1, 0)]
    assert values(overlaps_df, "doc_id", "item_id", "start") == expected


def test_short_items_match_exactly_or_with_one_substitution_if_at_least_seven_words(
    spark,
):
    items = [[f"w{length}x{n}" for n in range(length)] for length in range(2, 13)]
    texts, expected = [], []
    for (item_id, item), num_substitutions in product(enumerate(items), range(3)):
        # Generate a synthetic copy of the item for each combination of substituted positions.
        for positions in combinations(range(len(item)), num_substitutions):
            passage = [
                "changed" if n in positions else word for n, word in enumerate(item)
            ]
            if num_substitutions <= (len(item) >= 7):
                expected.append((len(texts), item_id))
            padding = ["other"] * (len(texts) % 3 * 10)
            texts.append(" ".join(padding + passage + padding))
    docs = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, map(" ".join, items))
    assert values(find_overlaps(docs, benchmark_df), "doc_id", "item_id") == expected
    clean_df = drop_contaminated(docs, benchmark_df, SpacedSeeds(min_words=4))
    assert clean_df.count() == len(texts) - sum(
        len(items[item_id]) >= 4 for _, item_id in expected
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = make_edge_case_documents(spark, QUESTION)
    benchmark_df = with_conflicting_columns(make_benchmark(spark, [QUESTION]))
    assert collect_by_doc_id(find_overlaps(docs, benchmark_df), "start") == [
        0,
        0,
        len(FILLER_TEXT),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_by_doc_id(clean_df, "text") == [None, ""]


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    assert find_overlaps(
        make_documents(spark, []), make_benchmark(spark, [QUESTION])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [QUESTION]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="misses"):
        SpacedSeeds(masks=("1111111",))


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 1), (1 << 10, 5_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strangers
):
    hashes_df = spark.range(1_000).selectExpr("xxhash64(id) AS hash")
    bloom = bloom_filter(hashes_df, max_bytes)
    assert bloom.words.nbytes <= max_bytes
    assert (
        len(bloom.survivors(np.array(values(hashes_df, "hash")).view(np.uint64)))
        == 1_000
    )
    non_members = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    assert len(bloom.survivors(non_members)) <= most_strangers
