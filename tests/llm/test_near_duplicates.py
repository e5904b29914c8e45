"""Test connected components, SimHash clustering and embedding clustering against brute force."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import values
from tickloom.llm import queries, simhash
from tickloom.llm.components import EDGE_SCHEMA, connected_components
from tickloom.llm.embedding_dedup import embedding_groups
from tickloom.llm.frames import get_group_representatives, with_salt
from tickloom.llm.gray_index import GrayIndex, gray_rank
from tickloom.runtime import create_literal_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def reference_simhash(text: str) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints by random walks of one to three bit flips per step, plus boundary values."""
    rng = Random(3)
    fingerprints = [0, 1, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [*pairwise(range(-300, 0)), *pairwise(rng.sample(range(1_000, 1_400), 400))]
    edges += [(5_000, leaf) for leaf in range(4_000, 6_000)]
    edges += [(rng.randrange(600), rng.randrange(600)) for _ in range(350)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_df(spark, [*edges, *edges[:9], (None, 1)], EDGE_SCHEMA)
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_hot_key_is_salted_and_has_one_representative(spark):
    salted_df = with_salt(
        spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key"), "id"
    )
    assert max(values(salted_df.groupBy("key", "salt").count(), "count")) < 1_000
    hot_key_df = get_group_representatives(salted_df, ["key"], "id").filter("key = 0")
    assert values(hot_key_df, "leader", "copies", "once") == [(0, 3_000, False)] * 3 + [
        (0, 3_000, True)
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 5])
@pytest.mark.parametrize("count", [1, 5, 1_001])
def test_gray_index_matches_brute_force_hamming_search(count, max_distance):
    probes = make_clustered_fingerprints(1_100)
    fingerprints = probes[gray_rank(probes).argsort()][:count]
    actual = GrayIndex.of_codes(fingerprints).search(probes, max_distance)
    expected = np.nonzero(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= max_distance
    )
    assert np.array_equal(actual, expected)


def test_edges_across_gray_ranges_yield_same_components_as_brute_force(spark):
    fingerprints = make_clustered_fingerprints(1_500)
    fingerprints_df = create_literal_df(
        spark, enumerate(fingerprints.view(np.int64)), "node bigint, fingerprint bigint"
    )
    near_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    ).tolist()
    edges = values(simhash.find_hamming_edges(fingerprints_df, 2, range_points=50))
    nodes = range(len(fingerprints))
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, near_pairs)


def test_empty_gray_range_produces_no_edges(spark):
    fingerprints = [2**62 + (n << 55) for n in (0, 3, 60, 63)]
    fingerprints_df = create_literal_df(
        spark, enumerate(fingerprints), "node bigint, fingerprint bigint"
    )
    assert values(simhash.find_hamming_edges(fingerprints_df, 2)) == [(1, 0), (3, 2)]


def test_uniform_fingerprints_limit_probes_to_ranges_within_two_bits(spark):
    fingerprints_df = spark.range(50_000).selectExpr("xxhash64(id) AS fingerprint")
    range_index = GrayIndex.of_ranges(
        simhash._estimate_range_bounds(fingerprints_df, 2**6)
    )
    probe_indices, _ = range_index.search(make_clustered_fingerprints(200), 2)
    assert set(np.bincount(probe_indices)) == {1 + 6 + 15}


def test_simhash_clusters_match_brute_force(spark, tmp_path):
    rng = Random(2)
    texts = ["", " \t\x0b", "One", "oNE", "two words"]
    texts += ["É a\xa0b c", "é a\xa0b c", "a b c d", "a a a a"]
    for original in (random_text(rng, 400) for _ in range(6)):
        texts += [original, original.upper()]
        texts += [f"{original} {random_text(rng, n)}" for n in range(1, 9)]
    rng.shuffle(texts)
    fingerprints = list(map(reference_simhash, texts))
    pairs = combinations(range(len(texts)), 2)
    near_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(range(len(texts)), near_pairs)
    assert len(set(roots.values())) < len(set(fingerprints))

    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(queries.simhash_duplicates(spark, str(tmp_path)))
    assert actual == [
        (n, f"{fingerprint:016x}", roots[n])
        for n, fingerprint in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_cluster_of_edge_case_documents(spark):
    docs = make_edge_case_documents(spark, "one short text")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "doc_id") == [None, 1, 2, 4]


def test_empty_tables_have_no_clusters(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()
    assert embedding_groups(create_literal_df(spark, [], VECTORS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.995), (24, 0.98)])
def test_embedding_clusters_match_brute_force_across_cells_and_tiles(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(600, dimensions))
    noise = rng.normal(size=(600, dimensions))
    dense_cluster = centres[0] + 0.1 * noise[:300]
    near_duplicates = centres[:200] + 0.2 * noise[400:]
    embeddings = np.vstack(
        [centres, near_duplicates, dense_cluster, dense_cluster[:40], centres[[5] * 30]]
    )
    embeddings = rng.permutation(embeddings).astype(np.float32).astype(np.float64)
    labels = rng.integers(2, size=len(embeddings))

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = create_literal_df(
        spark,
        zip(range(len(embeddings)), embeddings.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    assert values(embedding_groups(embeddings_df, min_cosine, block_rows=50)) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0], 2)]
    rows += [(15, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(20, [1.0, 0.0], 1), (21, [3e38, -0.0], 1), *[(22, [1e-40, 0.0], 1)] * 2]
    assert values(
        embedding_groups(
            with_conflicting_columns(create_literal_df(spark, rows, VECTORS_SCHEMA))
        )
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(16)),
        *((n, 3, 20, n == 20) for n in (20, 21, 22, 22)),
    ]


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1.0, 0.01], 1),
        (4, [1.0, 0.0], 2),
    ]
    clusters_df = embedding_groups(create_literal_df(spark, rows, VECTORS_SCHEMA))
    assert values(clusters_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]
