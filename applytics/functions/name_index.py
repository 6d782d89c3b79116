"""Candidate pruning for fuzzy name matching, run locally within a task.

Strings of lengths a and b reach similarity c only if at least M = c * (a + b) / 2 of their characters match, in
order. Each filter below follows from this bound, so none produces false negatives:

- length: M is at most the shorter length;
- position: a matched character occurs at most a - M positions earlier in the name than in the text, or b - M later;
- count: at most a - M of the text's characters are missing from the name within that position range;
- order: the longest common subsequence has at least M characters.

The first three use posting lists keyed by length, character and position. These are stored as bitmaps, because
names like "University of ..." have no rare characters that would make a selective index key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

_ROUNDING_TOLERANCE = 1e-6
# Non-ASCII characters share a class with others, which can only loosen a filter. One extra class is used for padding.
_PAD_CLASS = 128
_PAIR_BATCH_SIZE = 1 << 20
_WORD_BITS = 64


def candidates(
    texts: Sequence[str], names: Sequence[str], cutoff: float
) -> Iterator[tuple[float, int, str]]:
    """Yield ``(similarity upper bound, text index, name)`` for each pair that passes all filters."""
    lengths = np.array([len(text) for text in texts], np.int64)
    classes = np.append(_encode_char_classes(texts), _PAD_CLASS)
    offsets = np.cumsum(lengths) - lengths
    for name_length, name_group in groupby(sorted(names, key=len), len):
        min_matches = np.ceil(
            cutoff * (lengths + name_length) / 2 - _ROUNDING_TOLERANCE
        ).astype(np.int64)
        if not name_length or not len(
            eligible := np.flatnonzero(min_matches <= np.minimum(lengths, name_length))
        ):
            continue
        index = _Postings(
            list(name_group),
            (lengths - min_matches)[eligible],
            name_length - min_matches[eligible],
        )
        eligible = eligible[np.argsort(lengths[eligible])]
        batch_size = max(1, _PAIR_BATCH_SIZE // max(len(index.names), name_length))
        for batch in np.split(eligible, range(batch_size, len(eligible), batch_size)):
            positions = np.arange(lengths[batch].max())[:, None]
            text_matrix = classes[
                np.where(positions < lengths[batch], offsets[batch] + positions, -1)
            ]
            text_idx, name_idx = index.near_enough(
                text_matrix,
                (lengths - min_matches)[batch],
                name_length - min_matches[batch],
            )
            lcs_lengths = index.common_subsequences(text_matrix, text_idx, name_idx)
            text_idx = batch[text_idx]
            passed = np.flatnonzero(lcs_lengths >= min_matches[text_idx])
            upper_bounds = (
                2 * lcs_lengths[passed] / (lengths[text_idx[passed]] + name_length)
            )
            yield from zip(
                upper_bounds.tolist(),
                text_idx[passed].tolist(),
                map(index.names.__getitem__, name_idx[passed].tolist()),
            )


class _Postings:
    """Bitmap index of equal-length names, allowing matches to shift up to ``earlier`` or ``later`` positions.

    Texts are passed as a matrix of character classes with one column per text.
    """

    def __init__(self, names: Sequence[str], earlier: np.ndarray, later: np.ndarray):
        self.names = names
        self._length = len(names[0])
        self._margin = earlier.max()
        # Two windows of this width are enough to cover the allowed positions of any character in a text.
        self._window = (earlier + later).max() // 2 + 1
        classes, (name_idx, position) = _encode_char_classes(names), np.divmod(
            np.arange(len(names) * self._length), self._length
        )
        present = np.zeros(
            (
                _PAD_CLASS + 1,
                2 * self._margin + self._length + later.max(),
                -(-len(names) // _WORD_BITS),
            ),
            "<u8",
        )
        np.bitwise_or.at(
            present,
            (classes, position + self._margin, name_idx // _WORD_BITS),
            _bit_mask(name_idx % _WORD_BITS),
        )
        for _ in range(self._window - 1):
            present[:, :-1] |= present[:, 1:]
        self._absent = ~present
        self._absent[_PAD_CLASS] = 0
        # For each name and character class, a bitmask of its occurrences in the first 64 positions.
        self._places = np.zeros((len(names), _PAD_CLASS + 1), np.uint64)
        fits_in_mask = position < _WORD_BITS
        np.bitwise_or.at(
            self._places,
            (name_idx[fits_in_mask], classes[fits_in_mask]),
            _bit_mask(position[fits_in_mask]),
        )

    def near_enough(
        self, text_matrix: np.ndarray, earlier: np.ndarray, later: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and name indices of the pairs that pass the position and count filters.

        Each pair has a bit-sliced counter of missing characters, one bit per plane. The counter is initialized
        so that it overflows as soon as the allowed number is exceeded.
        """
        shape = (len(earlier), self._absent.shape[2])
        n_planes = int(earlier.max()).bit_length()
        planes = [
            np.broadcast_to((earlier[:, None] >> bit & 1) - 1, shape).astype("<u8")
            for bit in range(n_planes)
        ]
        first_offset = self._margin - earlier
        second_offset = np.maximum(
            first_offset, self._margin + later - self._window + 1
        )
        overflow = np.zeros(shape, "<u8")
        for position, classes in enumerate(text_matrix):
            carry = (
                self._absent[classes, first_offset + position]
                & self._absent[classes, second_offset + position]
            )
            for plane in planes:
                plane ^= carry
                carry &= ~plane
            overflow |= carry
        passed = np.unpackbits(
            (~overflow).view(np.uint8), axis=1, count=len(self.names), bitorder="little"
        )
        return np.divmod(np.flatnonzero(passed.view(bool)), len(self.names))

    def common_subsequences(
        self, text_matrix: np.ndarray, text_idx: np.ndarray, name_idx: np.ndarray
    ) -> np.ndarray:
        """Return each pair's longest common subsequence length, using the bit-parallel algorithm of Crochemore et al.

        Characters after the first 64 of a name count as matched, so the result is an upper bound for longer names.
        """
        unmatched = ~np.zeros(len(text_idx), np.uint64)
        row_offsets = name_idx * self._places.shape[1]
        for classes in text_matrix:
            matches = unmatched & self._places.take(
                row_offsets + classes.take(text_idx)
            )
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(~unmatched).astype(np.int64) + max(
            0, self._length - _WORD_BITS
        )


def _encode_char_classes(strings: Sequence[str]) -> np.ndarray:
    return (
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4") % _PAD_CLASS
    ).astype(np.int64)


def _bit_mask(bit_positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << bit_positions.astype(np.uint64)
