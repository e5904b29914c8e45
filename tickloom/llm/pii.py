"""PII detection using patterns for structured values and a skip-chain CRF tagger for the rest.

Names, street addresses and bare numbers can only be identified as PII from context. The tagger uses
that context and links each capitalised word or long number to its next mention in the document,
ignoring case and accents. For example, "Dr. Okafor" in the first line identifies a bare "OKAFOR"
pages later.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_values
from tickloom.llm.frames import clean_text_column
from tickloom.llm.pii_examples import LabelledExample
from tickloom.llm.pii_patterns import Span, find_pattern_spans
from tickloom.llm.skip_chain import SkipChainCrf, TokenGraph
from tickloom.llm.words import (
    ALONE,
    GAP,
    JOINS,
    WordTokenizer,
    TokenizedTexts,
    lookup_indices,
    normalize_character,
)

# Character class bit flags and the token shapes derived from them. Number shapes encode length.
_HAS_LOWER, _HAS_UPPER, _HAS_DIGIT = 1, 2, 4
_OUTSIDE, _SIGN, _LOWER, _TITLE, _UPPER, _MIXED, _NUMBER = range(7)
_MAX_NUMBER_LENGTH = 10
_NUM_SHAPES = 2 * (_NUMBER + _MAX_NUMBER_LENGTH)

# Offsets, relative to a token, used for its word, shape and combined shape features.
_WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)
_SHAPE_OFFSETS = ((0,), (-1, 0), (0, 1), (-2, 0, 2))
_CONTEXT_RADIUS = 3

_TRAINING_BATCH_SIZE = 40

# High enough that a mention barely propagates a label unless that label is likely for it too.
_SHARPNESS = 16


class PiiTagger:
    """A trained CRF with its vocabulary and supported PII kinds."""

    def __init__(
        self, texts: Sequence[str], kinds: Sequence[str], min_word_count: int
    ) -> None:
        self.kinds = ("", *kinds)
        self._alphabet = WordTokenizer(_classify_character, normalize_character)
        self._contents = np.array(
            [_contents(chr(code)) for code in range(1 << 16)], np.uint8
        )
        hashes, counts = np.unique(
            self._alphabet.split(texts).hashes, return_counts=True
        )
        self._lexicon = hashes[counts >= min_word_count]
        feature_sizes = [len(self._lexicon) + 2] * len(_WORD_OFFSETS)
        feature_sizes += [_NUM_SHAPES ** len(offsets) for offsets in _SHAPE_OFFSETS]
        self._first_numbers = np.cumsum([0, *feature_sizes[:-1]], dtype=np.int32)[
            :, None
        ]
        self.field = SkipChainCrf(sum(feature_sizes), len(self.kinds), _SHARPNESS)

    def spans(self, texts: Sequence[str], min_confidence: float) -> list[list[Span]]:
        """Return the PII spans in each text, as runs of tokens with the same predicted label.

        A span is included only if at least one of its tokens reaches ``min_confidence``.
        """
        words = self._alphabet.split(texts)
        spans_by_row = [[] for _ in texts]
        if not len(words.hashes):
            return spans_by_row
        beliefs = self.field.beliefs(self._graph(words))
        rows = words.rows()
        labels = np.zeros(len(rows), np.int64)
        candidates = np.flatnonzero(beliefs[0] < 0.5)
        labels[candidates] = beliefs[:, candidates].argmax(axis=0)
        run_starts = np.flatnonzero(
            np.diff(rows * len(self.kinds) + labels, prepend=-1)
        )
        runs = np.column_stack([run_starts, np.append(run_starts[1:], len(labels))])
        for start, end in runs[labels[run_starts] > 0]:
            label, row = labels[start], rows[start]
            if beliefs[label, start:end].max() >= min_confidence:
                spans_by_row[row].append(
                    Span(self.kinds[label], *words.span(row, start, end))
                )
        return spans_by_row

    def labelled_graph(
        self, examples: Sequence[LabelledExample]
    ) -> tuple[TokenGraph, np.ndarray]:
        """Return the token graph for the examples and the ground-truth label of each token."""
        words = self._alphabet.split([example.text for example in examples])
        labels = np.zeros(len(words.hashes), np.int64)
        for offset, example in zip(words.origins[:-1], examples, strict=True):
            for kind, start, end in example.spans:
                start_token, end_token = words.starts.searchsorted(
                    [offset + start, offset + end]
                )
                labels[start_token:end_token] = self.kinds.index(kind)
        return self._graph(words), labels

    def _graph(self, words: TokenizedTexts) -> TokenGraph:
        rows, shapes = words.rows(), self._shapes(words)
        adjoins_previous = words.starts == np.roll(words.ends, 1)
        positions = np.arange(len(rows)) + _CONTEXT_RADIUS * (rows + 1)
        padded = np.full(
            (2, len(rows) + _CONTEXT_RADIUS * len(words.offsets)), _OUTSIDE, np.int32
        )
        padded[0, positions] = lookup_indices(self._lexicon, words.hashes) + 2
        padded[1, positions] = 2 * shapes + adjoins_previous
        shape_at = {
            offset: padded[1].take(positions + offset)
            for offset in set().union(*_SHAPE_OFFSETS)
        }
        features = [padded[0].take(positions + offset) for offset in _WORD_OFFSETS]
        for offsets in _SHAPE_OFFSETS:
            features.append(
                sum(
                    shape_at[offset] * _NUM_SHAPES**i
                    for i, offset in enumerate(offsets)
                )
            )

        # Initials and small numbers recur by chance: "Ann A. Li" says nothing about another "A".
        long_enough = words.ends - words.starts >= np.where(shapes < _NUMBER, 2, 3)
        mentions = np.flatnonzero((shapes >= _TITLE) & long_enough)
        mentions = mentions[words.hashes[mentions].argsort(kind="stable")]
        src, dst = mentions[:-1], mentions[1:]
        is_repeat = (words.hashes[src] == words.hashes[dst]) & (rows[src] == rows[dst])
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        return TokenGraph(
            features + self._first_numbers, row_starts, src[is_repeat], dst[is_repeat]
        )

    def _shapes(self, words: TokenizedTexts) -> np.ndarray:
        char_flags = self._contents.take(words.codes, mode="clip")
        token_flags = np.bitwise_or.reduceat(char_flags, words.starts)
        number_shapes = (
            _NUMBER - 1 + np.minimum(words.ends - words.starts, _MAX_NUMBER_LENGTH)
        )
        cases = (
            (token_flags == 0, _SIGN),
            (token_flags == _HAS_DIGIT, number_shapes),
            (token_flags > _HAS_DIGIT, _MIXED),
            (token_flags == _HAS_UPPER, _UPPER),
            (char_flags[words.starts] == _HAS_UPPER, _TITLE),
        )
        return np.select(*zip(*cases, strict=True), _LOWER)


def train_tagger(
    examples: Sequence[LabelledExample], min_word_count: int = 8
) -> PiiTagger:
    """Train a tagger for the labelled PII kinds. A few thousand short examples are sufficient.

    Words that occur fewer than ``min_word_count`` times are represented only by their shape.
    """
    kinds = sorted({span.kind for example in examples for span in example.spans})
    tagger = PiiTagger([example.text for example in examples], kinds, min_word_count)
    batch_starts = range(0, len(examples), _TRAINING_BATCH_SIZE)
    batches = (
        tagger.labelled_graph(examples[i : i + _TRAINING_BATCH_SIZE])
        for i in batch_starts
    )
    tagger.field.fit([(graph, labels) for graph, labels in batches if len(labels)])
    return tagger


def find_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    min_confidence: float = 0.7,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and PII ``spans`` (kind, start, end) for each document.

    The full text is scanned, without a shuffle. Spans use code point offsets and are sorted by
    start, with ties ordered email, ip, card, phone. Those four kinds come from patterns and are
    always included. Tagger spans are added only if they do not overlap a pattern match.

    Null or empty text has no spans. Duplicate rows get identical results, and a ``keep`` column
    named ``spans`` is replaced.
    """

    def detect_spans(chunk: pa.Array) -> list[list]:
        texts = chunk.to_pylist()
        return [
            list(map(_merge_pattern_spans, texts, tagger.spans(texts, min_confidence)))
        ]

    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_values(
        docs,
        clean_text_column(text_col),
        detect_spans,
        schema,
        keep,
        chunk_size=1 << 16,
    )


def _merge_pattern_spans(text: str, tagged: list[Span]) -> list[Span]:
    spans = find_pattern_spans(text)
    if tagged:
        pattern_mask = np.zeros(len(text), bool)
        for span in spans:
            pattern_mask[span.start : span.end] = True
        spans += [
            span for span in tagged if not pattern_mask[span.start : span.end].any()
        ]
    return sorted(spans, key=lambda span: span.start)


def _classify_character(character: str) -> int:
    if character.isalnum() or unicodedata.category(character).startswith("M"):
        return JOINS
    return ALONE if character.isprintable() and character != " " else GAP


def _contents(character: str) -> int:
    if not character.isalnum():
        return 0
    return (
        _HAS_DIGIT
        if character.isdigit()
        else _HAS_UPPER if character.isupper() else _HAS_LOWER
    )
