"""Canonical, length-limited Huffman codes over token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from applytics.llm.arrays import lengths_to_offsets, find_runs

# A codeword must fit in a four-byte read from its first byte, and the decoding table must fit in task memory.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's codeword length in the optimal prefix code limited to ``max_bits``, or 0 for unused ids.

    Uses the package-merge algorithm. Ties between equal counts are broken by id.
    """
    ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough for {len(ids)} different ids"
        )
    ids = ids[np.argsort(counts[ids], kind="stable")]
    leaf_masks, weights = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(ids))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(ids) - 2, len(ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code. Codewords are assigned by length and then id, so the lengths fully define it."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._n_slots = 1 << self._width - lengths[self._ranked]
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ranked] = (
            lengths_to_offsets(self._n_slots)[:-1].astype(np.uint64) << 64 - self._width
        )

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode token ids. Return the MSB-first bitstream and the starting bit offset of each block."""
        offsets = lengths_to_offsets(self._lengths[ids])
        starts = offsets[:-1]
        # Codewords do not overlap, so summing those that start in a 32-bit word gives it and its spill into the next.
        shifted_codes = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(shifted_codes, find_runs(starts >> 5)[0])
        words = np.zeros(len(sums) + 1, np.uint64)
        words[:-1] = sums >> 32
        words[1:] |= sums & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_tokens],
        )

    def decode(
        self,
        bitstream: bytes,
        block_offsets: np.ndarray,
        block_tokens: int,
        n_tokens: int,
    ) -> np.ndarray:
        """Decode the first ``n_tokens`` of the blocks at ``block_offsets``, vectorizing table lookups across blocks."""
        padding = bytes(block_tokens * self._width // 8 + 8)
        lookahead = np.ndarray(
            len(bitstream) + len(padding) - 3, ">u4", bitstream + padding, strides=(1,)
        ).astype(np.uint32)
        entries = np.empty((min(block_tokens, n_tokens), len(block_offsets)), np.uint32)
        bit_offsets = block_offsets.copy()
        for step_entries in entries:
            step_entries[:] = self._table[
                lookahead[bit_offsets >> 3] >> 32 - self._width - (bit_offsets & 7)
                & len(self._table) - 1
            ]
            bit_offsets += step_entries & 31
        return (entries.T.ravel() >> 5)[:n_tokens]

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_width`` bits to ``id << 5 | length`` for their leading codeword."""
        table = np.zeros(1 << self._width, np.uint32)
        table[: self._n_slots.sum()] = np.repeat(
            self._ranked << 5 | self._lengths[self._ranked], self._n_slots
        )
        return table
