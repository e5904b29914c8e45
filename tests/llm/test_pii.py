"""Test PII patterns against regexes, CRF inference against brute force, and tagging on held-out data.

All people, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import re
from copy import deepcopy
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    FILLER_TEXT,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import values
from tickloom.llm import queries
from tickloom.llm.pii import find_pii, train_tagger
from tickloom.llm.pii_examples import generate_synthetic_examples, sample_passages
from tickloom.llm.pii_patterns import find_pattern_spans
from tickloom.llm.skip_chain import SkipChainCrf, TokenGraph

FRAGMENTS = [
    *"a_@.+- (0",
    "b.c",
    "x@y.z",
    "1.2.3.4",
    "256",
    "0255",
    "4111",
    "1111",
    "+49",
    "555",
]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def make_passages(seed: int) -> list[str]:
    rng = Random(seed)
    return [
        ". ".join(random_text(rng, 12).capitalize() for _ in range(5))
        for _ in range(300)
    ]


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(generate_synthetic_examples(make_passages(1)))


@settings(max_examples=1_500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_long_runs_are_scanned_without_backtracking():
    runs = [
        "a" * 500_000,
        "@",
        "7" * 500_000,
        ";1.1.1." + "9" * 9_000,
        "+1" + "(" * 500_000,
    ]
    assert find_pattern_spans(" ".join(runs)) == []


@pytest.mark.parametrize(("firsts", "tolerance"), [([0, 3], 1e-5), ([0], 0.03)])
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    firsts, tolerance
):
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(features=6, labels=3)
    for weights in (crf.emissions, crf.transitions, crf.skips):
        weights[:] = rng.normal(size=weights.shape)
    exact_marginals = np.zeros((3, 6))
    for labels in product(range(3), repeat=6):
        transition_score = sum(
            crf.transitions[labels[n - 1 : n + 1]] for n in range(6) if n not in firsts
        )
        score = (
            crf.emissions[range(6), labels].sum()
            + transition_score
            + crf.skips[labels[1], labels[5]]
        )
        exact_marginals[labels, range(6)] += np.exp(score)
    graph = TokenGraph(
        np.arange(6)[None], np.array(firsts), np.array([1]), np.array([5])
    )
    assert crf.beliefs(graph) == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0), abs=tolerance
    )


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(make_passages(2), count=300, seed=9)
    tagged = tagger.spans([example.text for example in examples], 0.7)
    predicted = {(n, span) for n, spans in enumerate(tagged) for span in spans}
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.95 * len(predicted)
    assert len(predicted & expected) > 0.85 * len(expected)
    assert not any(tagger.spans(make_passages(3), 0.7))


def test_consecutively_repeated_word_is_not_tagged_as_name(tagger):
    rng = Random(5)
    repeated_prefixes = [
        f"{random_text(rng, 1).title()} " * rng.randint(3, 40) for _ in range(200)
    ]
    assert not any(
        tagger.spans(
            [prefix + random_text(rng, 9) for prefix in repeated_prefixes], 0.7
        )
    )


def test_only_skip_edges_propagate_names_to_distant_mentions_within_document(tagger):
    gap = random_text(Random(4), 300)
    without_title = f"{gap} Lisbon {gap} Okafor {gap} Lisbon {gap} Ókafor {gap}"

    def extract_names(model, *texts: str) -> list[list[str]]:
        tagged = zip(texts, model.spans(texts, 0.7), strict=True)
        return [
            [text[span.start : span.end] for span in spans] for text, spans in tagged
        ]

    with_title = f"we met Dr. Okafor {without_title}"
    assert extract_names(tagger, with_title, without_title) == [
        ["Okafor", "Okafor", "Ókafor"],
        [],
    ]
    linear_chain_tagger = deepcopy(tagger)
    linear_chain_tagger.field.skips[:] = 0
    assert extract_names(linear_chain_tagger, with_title) == [["Okafor"]]


@pytest.mark.parametrize("repeats", [30, 60, 2_000])
@pytest.mark.parametrize("share_before", [0, 0.5, 1])
def test_all_mentions_are_tagged_when_one_has_a_title(tagger, repeats, share_before):
    rng = Random(repeats)
    position = int(repeats * share_before)
    passages = [
        f"{random_text(rng, 12)} Okafor {random_text(rng, 12)}" for _ in range(repeats)
    ]
    with_title = " ".join(
        [*passages[:position], "we met Dr. Okafor", *passages[position:]]
    )
    mentions = [("name", *match.span()) for match in re.finditer("Okafor", with_title)]
    assert tagger.spans([with_title, " ".join(passages)], 0.7) == [mentions, []]


@pytest.mark.parametrize(
    ("name", "form"),
    [
        ("Okafor", "we met Dr. {name}, yes {name} {gap} {name} {gap}"),
        ("Okafor", "we met Dr. {name} {gap} {name}, yes {name} {gap} {name} {gap}"),
        ("Li", "we met Dr. {name} {gap} {name} {gap} {name} {gap}"),
    ],
)
def test_nearby_mentions_and_two_letter_names_are_linked(tagger, name, form):
    text = form.format(name=name, gap=random_text(Random(4), 30))
    mentions = [("name", *match.span()) for match in re.finditer(name, text)]
    assert tagger.spans([text, text.replace("Dr. ", "")], 0.7) == [mentions, []]


def test_beliefs_propagate_along_chain_until_convergence():
    crf = SkipChainCrf(features=2, labels=2)
    crf.emissions[1, 1], crf.transitions[:] = 5, 12 * np.eye(2)
    features = np.zeros((1, 201), int)
    no_edges = np.array([], int)
    features[0, 100] = 1
    assert (
        crf.beliefs(TokenGraph(features, np.array([0]), no_edges, no_edges))[1].min()
        > 0.98
    )


def test_pattern_and_tagger_spans_use_code_point_offsets_on_edge_case_rows(
    spark, tagger
):
    docs = make_edge_case_documents(
        spark, "😀 ask Mrs Lindqvist at ann@example.org or +1 (202) 555-0100"
    )
    spans = [("name", 10, 19), ("email", 23, 38), ("phone", 42, 59)]
    shifted_spans = [
        (kind, start + len(FILLER_TEXT), end + len(FILLER_TEXT))
        for kind, start, end in spans
    ]
    pii_df = find_pii(docs, tagger, keep=docs.columns)
    assert collect_by_doc_id(pii_df, "spans") == [
        spans,
        spans,
        spans,
        [],
        [],
        shifted_spans,
    ]
    assert max(map(len, sample_passages(docs, length=100))) == 100


def test_training_and_tagging_handle_empty_input(spark):
    docs = make_documents(spark, [])
    examples = generate_synthetic_examples(sample_passages(docs), count=20)
    assert find_pii(docs, train_tagger(examples)).isEmpty()
    assert train_tagger([]).spans(["Dr. Okafor"], 0.5) == [[]]


def test_query_orders_spans_with_same_start_by_kind(spark, tmp_path):
    docs = make_documents(spark, ["10.0.0.1@example.org, 4111 1111 1111 1111", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "email:0:20,ip:0:8,card:22:41"
    assert values(queries.personal_data(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            1,
            0,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (1, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]
