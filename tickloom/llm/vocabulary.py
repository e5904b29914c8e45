"""An array-backed byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tickloom.llm.pretokens import PreTokenizer, character_classes

DEFAULT_FILE = "byte_bpe_50k.json"

# Sentinel used both as the rank of an unmergeable pair and as the end-of-sequence symbol.
NO_RANK = END = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. ``merges[r]`` holds the left, right and merged token ids for rank ``r``.

    ``spellings`` maps each token id to its bytes. ``joinable[a, b]`` is true if any merge joins a
    token ending in byte ``a`` to one starting with byte ``b``.
    """

    pretokenizer: PreTokenizer
    byte_ids: np.ndarray
    merges: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]
    joinable: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_RANK`` if it has no merge."""
        keys = _pair_keys(left, right)
        indices = self.sorted_pairs.searchsorted(keys)
        return np.where(
            self.sorted_pairs[indices] == keys, self.sorted_ranks[indices], NO_RANK
        )

    def sequences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte strings to single-byte token ids, appending ``END`` to each string."""
        return np.insert(self.byte_ids[data], offsets[1:], END)

    def specials_among(self, pretokens: pa.Array) -> dict[int, int]:
        """Map the index of each special token in the distinct ``pretokens`` to its token id."""
        ids_by_index = {
            pretokens.index(t.encode()).as_py(): n for t, n in self.special_ids.items()
        }
        return {
            index: token_id for index, token_id in ids_by_index.items() if index >= 0
        }


def drop_overlapping_positions(
    positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Drop overlaps from a pair's sorted positions, left to right; "aaaa" keeps two of three."""
    indices = np.arange(len(positions))
    run_starts = np.where(positions == np.roll(right_positions, 1), 0, indices)
    return positions[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the calling process needs access to the file. Raises ``ValueError`` if the tokenizer is not
    plain byte-level BPE, rather than producing ids that differ from the ``tokenizers`` library.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    byte_chars = _byte_to_unicode()
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
    token_bytes = {
        n: text.translate(byte_decoder).encode("latin-1", "replace")
        for text, n in ids.items()
    }
    token_bytes |= {n: token.encode() for token, n in special_ids.items()}
    rank_by_token = np.full(max(token_bytes) + 1, -1)
    rank_by_token[merges[:, 2]] = np.arange(len(merges))
    if (rank_by_token[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise ValueError(f"{file.name} merges a token before the merge that makes it")

    joinable = np.zeros((256, 256), bool)
    for left, right in pairs:
        joinable[byte_decoder[ord(left[-1])], byte_decoder[ord(right[0])]] = True
    keys = _pair_keys(merges[:, 0], merges[:, 1])
    order = np.argsort(keys)
    return Vocabulary(
        pretokenizer=PreTokenizer(character_classes(), tuple(special_ids)),
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        merges=merges,
        spellings=pa.array(
            [token_bytes.get(n, b"") for n in range(max(token_bytes) + 1)], pa.binary()
        ),
        special_ids=special_ids,
        joinable=joinable,
        sorted_pairs=np.append(keys[order], np.iinfo(np.int64).max),
        sorted_ranks=np.append(order, NO_RANK).astype(np.int32),
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 as is, others from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            token.get(name) for token in spec["added_tokens"] for name in token_options
        )
    )
