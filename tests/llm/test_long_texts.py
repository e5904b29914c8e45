"""Test that chunking long texts bounds memory usage without changing results."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Sequence
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import FILLER_TEXT
from tickloom.llm import batches, toxicity
from tickloom.llm.pretokens import PreTokenizer, character_classes
from tickloom.llm.words import GAP, JOINS, WordTokenizer, normalize_character

FRAGMENTS = [*"  \n\t\xa0\x1c᠎　aé7'.桥😀", "'s", "word", "Other", "<end>", "<a b>"]

Step = Callable[[list[str]], Sequence]


@pytest.fixture(scope="module")
def steps() -> dict[str, Step]:
    def make_pretokenizer_step(special_token: str) -> Step:
        pretokenizer = PreTokenizer(character_classes(), (special_token,))
        return lambda texts: vars(pretokenizer.split(pa.array(texts))).values()

    word_tokenizer = WordTokenizer(
        lambda c: JOINS if c.isalnum() else GAP, normalize_character
    )
    ngram_extractor = toxicity.NgramExtractor([3, 6])
    return {
        "words": lambda texts: vars(word_tokenizer.split(texts)).values(),
        "ngrams": lambda texts: ngram_extractor.counts(pa.array(texts)),
        "pretokens": make_pretokenizer_step("<end>"),
        "spaced special": make_pretokenizer_step("<a b>"),
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
    ),
    length=st.integers(1, 9),
)
def test_results_are_independent_of_chunk_size(steps, texts, length):
    def run_steps() -> list:
        return [array.tolist() for step in steps.values() for array in step(texts)]

    expected = run_steps()
    with patch.object(batches, "PIECE_LENGTH", length), patch.object(
        toxicity, "_BYTES_AT_ONCE", 9
    ):
        assert run_steps() == expected


@pytest.mark.parametrize("name", ["words", "ngrams", "pretokens"])
def test_peak_memory_per_character_is_bounded_for_long_text(steps, name):
    text = FILLER_TEXT * 40
    tracemalloc.start()
    try:
        steps[name]([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 15 * len(text)
