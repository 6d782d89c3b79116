"""Vectorized word tokenization and 64-bit hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from applytics.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    to_binary,
)

CHUNK_BYTES = 1 << 20

ArrowRows = pa.RecordBatch | pa.Table

IS_NON_WHITESPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
# Mask n selects the first n bytes of a little-endian integer, for n from 0 to 8.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_chunks(
    batches: Iterable[ArrowRows], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[ArrowRows]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound intermediate arrays."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + 1, chunk_bytes
        ):
            yield batch.slice(row_slice.start, row_slice.stop - row_slice.start)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` at offset ``starts[i]``; text ``j`` has ``counts[j]`` words.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: np.ndarray = IS_NON_WHITESPACE,
    ) -> TokenizedTexts:
        data, sizes = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = boundaries[::2]
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, lengths_to_offsets(sizes))),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processing eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        hashes = mix64(
            blocks[self.starts] & PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.astype(np.uint64)
        if len(long_words := np.flatnonzero(self.lengths > 8)):
            n_tail_blocks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_tail_blocks)
            offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_blocks = (
                blocks[self.starts[word_indices] + offsets]
                & PREFIX_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
                lengths_to_offsets(n_tail_blocks)[:-1],
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        if not len(self.starts):
            return pa.array([], pa.string())
        # Build a zero-copy array in which words and separators alternate, then take every other element.
        boundaries = (
            np.column_stack([self.starts, self.starts + self.lengths])
            .astype(np.int32)
            .ravel()
        )
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return segments.take(np.arange(0, len(segments), 2))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Return one string per text, joining the words selected by ``mask`` with single spaces."""
        starts = self.starts[mask]
        lengths = self.lengths[mask] + 1
        data = self.data[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        data[offsets[1:] - 1] = ord(" ")
        sizes = np.diff(
            offsets[lengths_to_offsets(mask)[lengths_to_offsets(self.counts)]]
        )
        return pc.ascii_rtrim(to_binary(data, sizes).view(pa.string()), " ")


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the ``width``-word shingle starting at each word. Shingles can cross text boundaries."""
    shingles = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        shingles = mix64(shingles[:-step] * GOLDEN_RATIO_64 + shingles[step:])
        current_width = current_width + step
    return shingles
