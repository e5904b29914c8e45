"""A Hamming-distance index over 64-bit codes in Gray order.

Adjacent codes in Gray order share most of their leading bits, even where plain binary order would
carry, so consecutive codes have many bits in common. The index stores each common bit once, in the
highest node whose codes all share it. A search accumulates the Hamming distance as it descends and
prunes a subtree as soon as the maximum distance is exceeded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FAN_OUT = 4
_SHIFTS = (1, 2, 4, 8, 16, 32)
_ALL_BITS = np.iinfo(np.uint64).max


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    for shift in _SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


def gray_rank_column(code: Column) -> Column:
    """Compute the same bit pattern as :func:`gray_rank` for a bigint column."""
    for shift in _SHIFTS:
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayIndex:
    """A tree over leaves in Gray order, each defined by masks of its known one and zero bits."""

    def __init__(self, ones: np.ndarray, zeros: np.ndarray) -> None:
        self._levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            child_ones = _group_siblings(ones)
            child_zeros = _group_siblings(zeros)
            n_nodes = len(ones)
            ones = np.bitwise_and.reduce(child_ones, axis=1)
            zeros = np.bitwise_and.reduce(child_zeros, axis=1)
            child_masks = (child_ones | child_zeros) & ~(ones | zeros)[:, None]
            self._levels.insert(0, (n_nodes, child_ones, child_masks))
        self._root_pattern = ones[0]
        self._root_mask = ones[0] | zeros[0]

    @classmethod
    def of_codes(cls, codes: np.ndarray) -> GrayIndex:
        """Build an index from a non-empty array of codes sorted by Gray rank."""
        return cls(codes, ~codes)

    @classmethod
    def of_ranges(cls, first_ranks: np.ndarray) -> GrayIndex:
        """Build an index with one leaf per rank range, given the lower bound of each range."""
        last_ranks = np.append(first_ranks[1:] - 1, np.uint64(_ALL_BITS))
        masks = np.zeros_like(first_ranks)
        for bit in range(64):
            # A bit of the Gray code flips whenever the rank reaches an odd multiple of its value.
            first = first_ranks >> bit
            last = last_ranks >> bit
            is_constant = (first == last) | ((last - first == 1) & (first & 1 == 1))
            masks |= is_constant.astype(np.uint64) << bit
        codes = first_ranks ^ (first_ranks >> 1)
        return cls(codes & masks, ~codes & masks)

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of all probe-leaf pairs within ``max_distance`` on the known bits."""
        distances = np.bitwise_count((probes ^ self._root_pattern) & self._root_mask)
        probe_idx = np.flatnonzero(distances <= max_distance)
        node_idx = np.zeros_like(probe_idx)
        distances = distances[probe_idx]
        for n_nodes, patterns, masks in self._levels:
            diff = (patterns.take(node_idx, 0) ^ probes[probe_idx, None]) & masks.take(
                node_idx, 0
            )
            totals = (np.bitwise_count(diff) + distances[:, None]).ravel()
            hits = np.flatnonzero(totals <= max_distance)
            pair_idx, child_idx = np.divmod(hits, _FAN_OUT)
            node_idx = node_idx[pair_idx] * _FAN_OUT + child_idx
            valid = node_idx < n_nodes
            probe_idx = probe_idx[pair_idx[valid]]
            node_idx = node_idx[valid]
            distances = totals[hits[valid]]
        return probe_idx, node_idx


def _group_siblings(bits: np.ndarray) -> np.ndarray:
    """Reshape to one row per parent. Edge padding leaves the last row's common bits unchanged."""
    return np.pad(bits, (0, -len(bits) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
