r"""Vectorized pre-tokenization for byte-level BPE, which only merges within a pre-token.

Pre-tokens are the matches of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each boundary
depends only on nearby characters, so all boundaries are found with array operations, without
creating a Python object per pre-token.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from tickloom.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    chunk_bounds,
    split_texts,
    lengths_to_offsets,
)
from tickloom.llm.words import code_points

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Unicode has no letters, numbers or spaces among the surrogates or beyond the fourth plane.
_CLASSIFIED_RANGES = (range(0xD800), range(0xE000, 0x40000))


@cache
def character_classes() -> np.ndarray:
    """Build a code point to character class lookup table using the ``tokenizers`` regex engine.

    Python's own tables use a different Unicode version and would split rare scripts differently.
    """
    classes = np.full(_CLASSIFIED_RANGES[-1].stop + 1, OTHER, np.uint8)
    for code_range in _CLASSIFIED_RANGES:
        characters = "".join(map(chr, code_range))
        for char_class, complement in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            runs = pre_tokenizers.Split(Regex(complement), "removed").pre_tokenize_str(
                characters
            )
            for run, _ in runs:
                classes[ord(run[0]) : ord(run[-1]) + 1] = char_class
    return classes


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: text ``i`` is ``distinct[uses[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class PreTokenizer:
    """Pre-tokenizer that keeps special tokens intact and splits the text around them separately."""

    classes: np.ndarray
    specials: tuple[str, ...]

    def split(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts into pre-tokens, deduplicated since equal ones merge identically."""
        data, text_offsets = to_byte_buffer(texts)
        # Chunking a long text could split a special token that contains whitespace.
        parts = (
            texts if re.search(r"\s", "".join(self.specials)) else split_texts(texts)[0]
        )
        part_offsets = to_byte_buffer(parts)[1]
        boundaries = []
        for start, end in chunk_bounds(parts, 1 << 18):
            base_offset = part_offsets[start]
            leading_bytes = np.flatnonzero(
                data[base_offset : part_offsets[end]] & 0xC0 != 0x80
            )
            byte_starts = leading_bytes[self._starts(parts[start:end].to_pylist())]
            boundaries.append((byte_starts + base_offset).astype(np.int32))
        offsets = np.concatenate([*boundaries, text_offsets[-1:]])
        encoded = to_binary_array(data, offsets).dictionary_encode()
        indices = encoded.indices.to_numpy()
        return PreTokens(
            encoded.dictionary, indices, offsets.searchsorted(text_offsets)
        )

    def _starts(self, texts: list[str]) -> np.ndarray:
        """Return the character offset of each pre-token in the concatenated texts."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        codes = code_points(joined)
        special_spans = self._special_spans(joined, text_offsets)
        hard_boundaries = np.zeros(len(codes) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[special_spans.ravel()] = True

        classes = self.classes.take(codes, mode="clip")
        class_changes = classes[:-1] != classes[1:]
        # Split off the last whitespace character before a word; a plain space prefixes the word.
        is_last_space = class_changes & (classes[:-1] == SPACE) & ~hard_boundaries[1:-1]
        is_start = hard_boundaries.copy()
        is_start[1:-1] |= class_changes & ~(is_last_space & (codes[:-1] == ord(" ")))
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[codes[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start[:-1])

    def _special_spans(self, joined: str, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if present := [token for token in self.specials if token in joined]:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in pairwise(text_offsets):
                spans += [
                    match.span() for match in pattern.finditer(joined, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)
