"""Licence detection using a generalised suffix automaton over tokenized templates.

A single pass through the automaton finds the longest template substring ending at each word of a
text. Sufficiently long matches that occur in the same order in the text and template are chained,
so notices are detected despite substituted names, omitted clauses or comment markers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_values
from tickloom.llm.frames import clean_text_column
from tickloom.llm.license_templates import TEMPLATES, Template
from tickloom.llm.suffix_automaton import SuffixAutomaton
from tickloom.llm.words import GAP, JOINS, WordTokenizer, TokenizedTexts, lookup_indices

_OUTPUT_SCHEMA = """n_words bigint, spans array<struct<label: string, template: int, first_word: bigint,
    end_word: bigint, start: int, end: int, coverage: double>>"""


class _Match(NamedTuple):
    """The longest template substring ending at word offset ``end`` (exclusive) of a text."""

    row: int
    end: int
    state: int
    length: int


class _MatchChain(NamedTuple):
    """A span of text in which ``covered`` words match a single template in order."""

    first: int
    end: int
    template: int
    covered: int


class LicenseScanner:
    """Detect licences by chaining matches of ``min_match`` or more words up to ``max_gap`` apart."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_match: int = 3,
        max_gap: int = 20,
    ) -> None:
        self._templates = templates
        self._max_gap = max_gap
        self._alphabet = WordTokenizer(
            _classify_character, lambda c: c.lower() if c.isascii() else c
        )
        words = self._alphabet.split([template.text for template in templates])
        self._lexicon, symbols = np.unique(words.hashes, return_inverse=True)
        sequences = [
            symbols[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        if not all(sequences):
            raise ValueError("a template has no words")
        self._sizes = list(map(len, sequences))
        self._min_match = min([min_match, *self._sizes])
        self._automaton = SuffixAutomaton(sequences)

        # Keyed by state: exact-match templates ending there, and positions in the other templates.
        self._phrases: dict[int, list[int]] = defaultdict(list)
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, sequence in enumerate(sequences):
            states = [
                state for state, _ in self._automaton.matching_statistics(sequence)
            ]
            if templates[template_id].min_coverage >= 1:
                self._phrases[states[-1]].append(template_id)
                continue
            for end, state in enumerate(states, 1):
                for suffix in self._automaton.suffix_states(state, self._min_match):
                    self._places[suffix].append((template_id, end))

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the word count and licence spans for each text."""
        words = self._alphabet.split(texts.to_pylist())
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, group in groupby(self._matches(words), lambda match: match.row):
            matches = list(group)
            row_offset = words.offsets[row]
            for chain in sorted(
                [*self._whole_phrases(matches), *self._best_notices(matches)]
            ):
                start, end, template_id, covered = chain
                label = self._templates[template_id].label
                coverage = covered / self._sizes[template_id]
                char_span = words.span(row, row_offset + start, row_offset + end)
                spans[row].append(
                    (label, template_id, start, end, *char_span, coverage)
                )
        return np.diff(words.offsets), spans

    def _matches(self, words: TokenizedTexts) -> Iterator[_Match]:
        """Yield matches, scanning only long in-vocabulary runs; other words reset the automaton."""
        symbols = lookup_indices(self._lexicon, words.hashes)
        rows = words.rows()
        starts = np.flatnonzero(np.diff(2 * rows + (symbols >= 0), prepend=-1))
        ends = np.append(starts, len(symbols))[1:]
        is_candidate = (symbols[starts] >= 0) & (ends - starts >= self._min_match)
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        runs = np.column_stack(
            [starts, ends, rows[starts], starts - words.offsets[rows[starts]]]
        )
        for start, end, row, word_offset in runs.tolist():
            statistics = self._automaton.matching_statistics(
                symbols[start:end].tolist()
            )
            for match_end, (state, length) in enumerate(statistics, word_offset + 1):
                if length >= self._min_match:
                    yield _Match(row, match_end, state, length)

    def _whole_phrases(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        for match in matches:
            for state in self._automaton.suffix_states(match.state, self._min_match):
                for template_id in self._phrases.get(state, ()):
                    if (size := self._sizes[template_id]) <= match.length:
                        yield _MatchChain(
                            match.end - size, match.end, template_id, size
                        )

    def _best_notices(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield non-overlapping chains, ranked by covered minus missing word count."""
        anchors = defaultdict(list)
        for match, next_match in pairwise([*matches, None]):
            if (
                next_match
                and next_match.end - next_match.length == match.end - match.length
            ):
                continue
            seen = set()
            for state in self._automaton.suffix_states(match.state, self._min_match):
                length = min(match.length, self._automaton.longest[state])
                for template_id, template_end in self._places.get(state, ()):
                    if (template_id, template_end) not in seen:
                        seen.add((template_id, template_end))
                        anchors[template_id].append((match.end, template_end, length))
        chains = [
            chain
            for template_id in anchors
            for chain in self._chains(template_id, anchors[template_id])
        ]
        chains.sort(
            key=lambda chain: (self._sizes[chain.template] - 2 * chain.covered, chain)
        )
        is_assigned = np.zeros(matches[-1].end, bool)
        for chain in chains:
            if not is_assigned[chain.first : chain.end].any():
                is_assigned[chain.first : chain.end] = True
                yield chain

    def _chains(
        self, template_id: int, anchors: list[tuple[int, int, int]]
    ) -> list[_MatchChain]:
        """Return the best chain ending at each template anchor, if it meets ``min_coverage``."""
        chains: list[tuple[_MatchChain, int]] = []
        for end, template_end, length in anchors:
            best = _MatchChain(end - length, end, template_id, length)
            for prev, prev_template_end in reversed(chains):
                text_delta = end - prev.end
                template_delta = template_end - prev_template_end
                if text_delta - length > self._max_gap:
                    break
                gain = min(length, text_delta, template_delta)
                can_extend = gain > 0 and template_delta - length <= self._max_gap
                if can_extend and prev.covered + gain > best.covered:
                    best = _MatchChain(
                        prev.first, end, template_id, prev.covered + gain
                    )
            chains.append((best, template_end))
        min_covered = (
            self._templates[template_id].min_coverage * self._sizes[template_id]
        )
        return [chain for chain, _ in chains if chain.covered >= min_covered]


def scan_licenses(
    docs: DataFrame,
    scanner: LicenseScanner | None = None,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words`` and licence ``spans`` for each document.

    The full text is scanned, without a shuffle. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Each span contains its ``label``, ``template`` index,
    word and code point offsets (zero-based, end-exclusive) and template ``coverage``. Spans are
    sorted by position; ties between notices are broken by template order.

    Null or empty text has no words or spans. Duplicate rows get identical results, and output
    columns replace any ``keep`` columns of the same name.
    """
    return map_values(
        docs,
        clean_text_column(text_col),
        (scanner or LicenseScanner()).scan,
        _OUTPUT_SCHEMA,
        keep,
    )


def _classify_character(character: str) -> int:
    return JOINS if character.isalnum() or not character.isascii() else GAP
