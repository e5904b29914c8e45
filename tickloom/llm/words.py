"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import lengths_to_offsets, segment_bounds

# Character classes: separator, word character and single-character word.
GAP, JOINS, ALONE = range(3)

_LOOKUP_TABLE_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values so each output bit depends on all input bits."""
    values = (values ^ (values >> 31)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


def lookup_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()


def normalize_character(character: str) -> str:
    """Lowercase a character and strip its accents."""
    base, *marks = unicodedata.normalize("NFD", character.lower())
    return base if all(map(unicodedata.combining, marks)) else character


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans and hashes for a batch of texts, in order.

    ``codes`` holds the concatenated code points, with a newline after each text. ``origins`` holds
    each text's start offset in ``codes``, and ``starts`` and ``ends`` hold the word boundaries.
    The words of text ``i`` are the slice ``offsets[i]:offsets[i + 1]``.
    """

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Return the code point offsets of words ``start:end``, relative to text ``row``."""
        text_offset = self.origins[row]
        return int(self.starts[start] - text_offset), int(
            self.ends[end - 1] - text_offset
        )


class WordTokenizer:
    """A word tokenizer with configurable character classes and character folding.

    ``classify`` maps a character to ``GAP``, ``JOINS`` or ``ALONE``, and must return ``GAP`` for
    spaces and newlines. Characters outside the Basic Multilingual Plane are always ``JOINS`` and
    are never folded.
    """

    def __init__(
        self, classify: Callable[[str], int], fold: Callable[[str], str]
    ) -> None:
        characters = list(map(chr, range(_LOOKUP_TABLE_SIZE)))
        self._roles = np.array([*map(classify, characters), JOINS], np.uint8)
        self._folded = np.array([*(ord(fold(c)) for c in characters), 0], np.uint32)
        self._folded[self._roles == GAP] = 0

    def fold(self, codes: np.ndarray) -> np.ndarray:
        """Return the folded code points, with all separators mapped to zero."""
        folded = self._folded.take(codes, mode="clip")
        np.copyto(folded, codes, where=codes >= _LOOKUP_TABLE_SIZE)
        return folded

    def split(self, texts: Sequence[str]) -> TokenizedTexts:
        """Split full texts into words and compute a 64-bit polynomial hash of each folded word."""
        joined = "\n".join([*texts, ""])
        codes = code_points(joined)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        segment_words = (
            self._words(codes[start : end + 1], start)
            for start, end in segment_bounds(joined)
        )
        starts, ends, hashes = map(np.concatenate, zip(*segment_words, strict=True))
        return TokenizedTexts(
            codes,
            text_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    def _words(
        self, codes: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word starts, ends and hashes in ``codes``, which must end with a separator."""
        char_classes = self._roles.take(codes, mode="clip")
        in_word = char_classes != GAP
        is_joining = char_classes == JOINS
        is_continuation = is_joining & np.roll(is_joining, 1)
        starts = np.flatnonzero(in_word & ~is_continuation)
        ends = np.flatnonzero(in_word & ~np.roll(is_continuation, -1)) + 1
        terms = self.fold(codes) * _powers(_HASH_BASE, len(codes))
        hashes = mix64(
            np.add.reduceat(terms, starts)
            * _powers(_HASH_BASE_INVERSE, len(codes))[starts]
        )
        return starts + offset, ends + offset, hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
