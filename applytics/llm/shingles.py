"""Represent texts as sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from applytics.llm.arrays import (
    mix64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
)
from applytics.llm.words import TokenizedTexts, shingle_hashes


class ShingleSets:
    """Distinct shingle hashes for a batch of texts, where shingle ``tokens[i]`` belongs to text ``row[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_words: int):
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        # Zero-pad the end of each text so that a short text still produces one full shingle.
        offsets = lengths_to_offsets(words.counts + shingle_words - 1)
        hashes = np.zeros(offsets[-1], np.uint64)
        hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        n_windows = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = shingle_hashes(hashes, shingle_words)[
            concat_ranges(offsets[:-1], n_windows)
        ]
        row_idx = element_row_indices(n_windows)
        is_first_occurrence = ~pd.Index(
            shingles + row_idx.astype(np.uint64)
        ).duplicated()
        self.tokens = shingles[is_first_occurrence]
        self.row = row_idx[is_first_occurrence]
        self.sizes = np.bincount(self.row, minlength=len(texts))

    def digest(self, seed: int = 0) -> np.ndarray:
        """Return an order-independent hash of each text's shingle set."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.row, mix64(self.tokens + np.uint64(seed)))
        return sums.view(np.int64)
