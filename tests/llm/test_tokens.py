"""Test BPE encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    FILLER_TEXT,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import values
from tickloom.llm import bpe, queries
from tickloom.llm.token_counts import count_batch_tokens, count_tokens
from tickloom.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tickloom.runtime import create_literal_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'!<|>0²aAsté漢😀\x00﻿́",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'d",
        "'m",
        "'S",
        "re",
        "ll",
        "aa",
        "the",
        "12",
        "==",
    ),
    *("<|endoftext|>", "<|endof", "text|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_matches_reference(
    vocabulary, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = reference_token_ids(tokenizer, texts)
    batch = pa.array(texts)
    encoded = bpe.encode_texts(vocabulary, batch)
    assert encoded.to_pylist() == expected
    assert bpe.decode_ids(vocabulary, encoded).to_pylist() == texts
    assert count_batch_tokens(vocabulary, batch).tolist() == list(map(len, expected))


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_and_counts_match_reference_for_arbitrary_text(
    vocabulary, library, texts
):
    assert_matches_reference(vocabulary, library, texts)


def test_unicode_character_classes_match_reference(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(c)}'s1{chr(c)}" for c in code_points[i::50]) for i in range(50)
    ]
    assert_matches_reference(vocabulary, library, texts)


def test_merges_match_reference_for_long_pretokens_and_overlapping_pairs(
    vocabulary, library
):
    letters = "".join(Random(1).choices(ascii_lowercase, k=50_000))
    runs = [char * length for char in "a =0.\n" for length in (*range(1, 20), 10_001)]
    assert_matches_reference(vocabulary, library, [letters, "ab" * 20_000, *runs])


@settings(max_examples=200, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decoding_matches_reference_for_arbitrary_ids(vocabulary, library, ids):
    decoded = bpe.decode_ids(
        vocabulary, pa.array([[13], ids], pa.list_(pa.int32()))[1:]
    )
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_batched_encode_decode_and_count_handle_edge_case_rows(
    spark, vocabulary, library
):
    text = "It's  naïve<|endoftext|>\n"
    docs = make_edge_case_documents(spark, text)
    texts = [text, text, text, "", "", FILLER_TEXT + text]
    expected = reference_token_ids(library, texts)
    encoded_df = bpe.encode(docs, vocabulary, keep=docs.columns, block_bytes=30)
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns)
    assert sorted(decoded_df.columns) == sorted(docs.columns)
    assert collect_by_doc_id(encoded_df, "token_ids") == expected
    assert collect_by_doc_id(decoded_df, "decoded") == texts
    round_trip_df = bpe.round_trip(docs, vocabulary)
    assert values(round_trip_df) == values(decoded_df, *round_trip_df.columns)
    counts_df = count_tokens(docs, vocabulary, keep=docs.columns, batch_bytes=30)
    assert collect_by_doc_id(counts_df, "n_tokens") == list(map(len, expected))
    assert collect_by_doc_id(counts_df, "n_bytes") == [
        len(text.encode()) for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    token_ids = [None, [], [None, -1, 64, 10**6]]
    df = create_literal_df(
        spark, enumerate(token_ids), "doc_id bigint, token_ids array<bigint>"
    )
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == ["", "", "a"]


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, library):
    docs = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF' AS string) AS text")
    assert collect_by_doc_id(
        bpe.encode(docs, vocabulary), "token_ids"
    ) == reference_token_ids(library, ["a�"])


def test_empty_input_produces_empty_output(spark, vocabulary):
    docs = make_documents(spark, [])
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).isEmpty()
    assert count_tokens(docs, vocabulary).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_queries_match_reference_on_sample_data(spark, sample_folder, library):
    docs_df = queries.read_table(spark, sample_folder, "documents")
    doc_ids, texts = zip(*values(docs_df, "doc_id", "text"))
    docs = list(
        zip(doc_ids, map(str.encode, texts), reference_token_ids(library, list(texts)))
    )
    assert values(queries.encode_and_decode(spark, sample_folder)) == [
        (
            doc_id,
            len(tokens),
            sha256(",".join(map(str, tokens)).encode()).hexdigest(),
            sha256(text).hexdigest(),
        )
        for doc_id, text, tokens in docs
    ]
    expected_counts = [
        (doc_id, len(text), len(tokens), len(tokens) > 512)
        for doc_id, text, tokens in docs
    ]
    assert values(queries.token_counts(spark, sample_folder)) == expected_counts
