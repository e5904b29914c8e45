"""Test the suffix automaton against substring search, and licence detection on modified notices."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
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
from tickloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tickloom.llm.licenses import LicenseScanner, scan_licenses
from tickloom.llm.suffix_automaton import SuffixAutomaton

MIT_LICENSE_TEXT = NOTICES[0].text


@pytest.fixture(scope="module")
def notices_in():
    scanner = LicenseScanner(NOTICES)
    return lambda text: [
        (span[0], span[-1]) for span in scanner.scan(pa.array([text]))[1][0]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_matching_suffix_lengths(sequences, text):
    def longest_suffix_length(end: int) -> int:
        match_lengths = (
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        )
        return max(match_lengths, default=0)

    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    lengths = [length for _, length in automaton.matching_statistics(text.encode())]
    assert lengths == [longest_suffix_length(end) for end in range(1, len(text) + 1)]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_notice_in_comment_is_distinguished_from_similar_licenses(notices_in, notice):
    assert (
        notices_in(notice.text.upper().replace("\n", "\n * ") * 2)
        == [(notice.label, 1.0)] * 2
    )


def test_match_chaining_allows_small_edits_but_not_large_gaps_or_reordering(notices_in):
    edited = MIT_LICENSE_TEXT.replace("any person", "anybody at Example Ltd").replace(
        "merge, publish, ", ""
    )
    assert notices_in(edited) == [("mit", pytest.approx(0.95, abs=0.01))]
    head = MIT_LICENSE_TEXT[: len(MIT_LICENSE_TEXT) // 2]
    tail = MIT_LICENSE_TEXT[len(MIT_LICENSE_TEXT) // 2 :]
    assert notices_in(f"{head} {random_text(Random(1), 30)} {tail}") == []
    assert notices_in(f"{tail} {head}") == []


def test_finds_nested_and_self_overlapping_phrases():
    scanner = LicenseScanner(
        [Template("long", "x a b a y"), Template("short", "a b a")]
    )
    _, (spans,) = scanner.scan(pa.array(["x a b a b a y x a b a y"]))
    expected = [("short", 1), ("short", 3), ("long", 7), ("short", 8)]
    assert [(span[0], span[2]) for span in spans] == expected


def test_base_columns_match_brute_force_phrase_search(spark, tmp_path):
    rng = Random(2)
    fragments = [
        *(template.text for template in (*BASE_PHRASES, *NOTICES[:2])),
        "CC",
        "by",
        "é",
        "😀",
    ]
    fragments += [
        "Under the",
        "MIT LICENSE",
        "apache license",
        "version 2.0",
        "nc",
        "K",
    ]
    separators = [" ", " ", "-", "_", "\n", "", "\xa0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 12))
        for n in range(300)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        hits = [
            (position, phrase.label)
            for position in range(len(words))
            for phrase in BASE_PHRASES
            if words[position : position + len(phrase.text.split())]
            == phrase.text.split()
        ]
        hit_bounds = (hits[0][0], hits[-1][0]) if hits else (None, None)
        labels = ",".join(sorted({label for _, label in hits}))
        expected.append((doc_id, len(words), len(hits), *hit_bounds, labels))

    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(queries.license_findings(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == expected
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)
    assert all((row[7] >= 0.7) if row[6] else (row[7] == 0) for row in actual)
    assert any(row[5] != row[6] for row in actual)


def test_edge_case_rows_are_fully_scanned(spark):
    docs = make_edge_case_documents(spark, "😀 (CC BY-NC)")
    scanned_df = scan_licenses(docs, keep=docs.columns)
    assert collect_by_doc_id(scanned_df, "n_words") == [4, 4, 4, 0, 0, 60_004]
    assert collect_by_doc_id(scanned_df, "spans.start") == [
        [3],
        [3],
        [3],
        [],
        [],
        [len(FILLER_TEXT) + 3],
    ]
    assert collect_by_doc_id(scan_licenses(make_documents(spark, [None])), "spans") == [
        []
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
