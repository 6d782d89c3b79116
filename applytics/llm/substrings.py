"""Deduplicate substrings that also occur in an earlier document, using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half the minimum repeat length. Any sufficiently long
   repeat contains a full block of its source, so this sparse index has no false negatives.
2. Probe the index with every block-length sliding window. Only 32 bits of each probe are shuffled.
3. Extend each hit to the minimum repeat length, trying every left/right split of the extra words, in both
   the block's document and the probe's. Extensions are grouped by fingerprint rather than compared
   pairwise, so a passage shared by n documents costs O(n) comparisons instead of O(n^2).
4. Merge matching extensions that are consecutive in both documents into maximal repeats.

Extensions are treated as equal if their 64-bit fingerprints match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from applytics.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_runs,
    to_struct_array,
    to_lists,
)
from applytics.llm.bundles import (
    BUNDLE_BYTES,
    BundledCorpus,
    Entries,
    answer,
    assign_buckets,
    find_min_owners,
    lookup_indices,
)
from applytics.llm.corpus import stored, texts
from applytics.llm.words import TokenizedTexts, iter_text_chunks, shingle_hashes

_PROBE_FIELDS = {"anchor": np.uint32, "role": np.uint8}
_HIT_FIELDS = {"anchor": np.uint64}
_EXTENSION_FIELDS = {
    "key": np.uint64,
    "doc_id": np.int64,
    "start": np.int32,
    "is_shared": np.bool_,
}
_SOURCE_FIELDS = {"key": np.uint64, "doc_id": np.int64, "start": np.int32}

_IS_BLOCK, _IS_SHARED = 1, 2

OUTPUT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start long, length long, source_id long, source_start long>>"
)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, *, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Spans are matched against the original
    input, not the deduplicated output. Returns one row per input row, with ``doc_id``, ``text`` (the remaining
    words, joined by single spaces), ``n_words``, ``n_removed`` and ``repeats``. Each repeat has its ``start`` and
    ``length`` in words, and its earliest occurrence as ``source_id`` and ``source_start``.

    Null and empty texts have no words, and empty input returns no rows. Long texts are never truncated. Repeats
    within a single document are kept. Rows with the same id, including exact duplicates, are not deduplicated
    against each other. Rows with a null id are excluded from matching. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    bundles = BundledCorpus.deal(texts(docs), bundle_bytes)
    finder = _RepeatFinder(min_words, (min_words + 1) // 2, bundles.count)
    hits = stored(
        answer(
            bundles.send(finder.probes, _PROBE_FIELDS),
            _PROBE_FIELDS,
            _find_anchor_hits,
            _HIT_FIELDS,
        )
    )
    extensions = bundles.follow_up(
        hits, _HIT_FIELDS, finder.extensions, _EXTENSION_FIELDS
    )
    return bundles.receive(
        answer(extensions, _EXTENSION_FIELDS, _find_earliest_sources, _SOURCE_FIELDS),
        _SOURCE_FIELDS,
        finder.cut,
        OUTPUT_SCHEMA,
    )


class _DocumentChunk:
    """A chunk of tokenized documents, flattened into arrays with one element per word."""

    def __init__(self, docs: pa.Table):
        self.words = TokenizedTexts.split(docs["text"])
        self.hashes = self.words.hashes()
        self.row, self.place = element_row_indices(self.words.counts), concat_ranges(
            0, self.words.counts
        )
        self.doc_id = docs["doc_id"].fill_null(0).to_numpy()[self.row]
        # Treat documents with a null id as having length zero, so they produce no windows.
        self.words_left = (self.words.counts * docs["doc_id"].is_valid().to_numpy())[
            self.row
        ] - self.place

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of every full window of ``width`` words."""
        starts = np.flatnonzero(self.words_left >= width)
        return starts, shingle_hashes(self.hashes, width)[starts]


@dataclass(frozen=True)
class _RepeatFinder:
    """The three passes over each bundle: emit probes, extend hits and remove repeats."""

    min_words: int
    block_words: int
    n_buckets: int

    def probes(self, docs: pa.Table) -> tuple[np.ndarray, Entries]:
        chunk_results = []
        for chunk in map(_DocumentChunk, iter_text_chunks([docs])):
            starts, keys = chunk.windows(self.block_words)
            chunk_results.append(
                (
                    self._anchors(keys),
                    chunk.doc_id[starts],
                    chunk.place[starts] % self.block_words == 0,
                )
            )
        anchors, doc_ids, is_block = map(np.concatenate, zip(*chunk_results))
        group_ids, first_idx, is_shared = find_min_owners(anchors, doc_ids)
        roles = is_shared * np.uint8(_IS_SHARED)
        roles[group_ids[is_block]] |= _IS_BLOCK
        return anchors[first_idx] >> 32, {"anchor": anchors[first_idx], "role": roles}

    def extensions(self, docs: pa.Table, hits: Entries) -> tuple[np.ndarray, Entries]:
        chunk_results = []
        for chunk in map(_DocumentChunk, iter_text_chunks([docs])):
            starts, keys = chunk.windows(self.block_words)
            is_hit = np.zeros(len(chunk.hashes), bool)
            is_hit[starts] = lookup_indices(hits["anchor"], self._anchors(keys)) >= 0
            cum_hits = lengths_to_offsets(is_hit)
            starts, keys = chunk.windows(self.min_words)
            # The first full block of a repeat starts within its first block_words words.
            has_hit = cum_hits[starts + self.block_words] > cum_hits[starts]
            chunk_results.append(
                (
                    keys[has_hit],
                    chunk.doc_id[starts[has_hit]],
                    chunk.place[starts[has_hit]],
                )
            )
        keys, doc_ids, positions = map(np.concatenate, zip(*chunk_results))
        _, first_idx, is_shared = find_min_owners(keys, doc_ids)
        entries = {
            "key": keys[first_idx],
            "doc_id": doc_ids[first_idx],
            "start": positions[first_idx],
            "is_shared": is_shared,
        }
        return assign_buckets(keys[first_idx], self.n_buckets), entries

    def cut(self, docs: pa.Table, sources: Entries) -> pa.Table:
        return pa.concat_tables(
            self._cut_chunk(chunk, sources) for chunk in iter_text_chunks([docs])
        )

    def _cut_chunk(self, docs: pa.Table, sources: Entries) -> pa.Table:
        chunk = _DocumentChunk(docs)
        starts, keys = chunk.windows(self.min_words)
        source_idx = lookup_indices(sources["key"], keys)
        starts = starts[source_idx >= 0]
        source_idx = source_idx[source_idx >= 0]
        is_duplicate = sources["doc_id"][source_idx] < chunk.doc_id[starts]
        starts = starts[is_duplicate]
        source_idx = source_idx[is_duplicate]
        source_ids = sources["doc_id"][source_idx]
        source_starts = sources["start"][source_idx].astype(np.int64)

        run_starts, run_lengths = find_runs(
            chunk.row[starts],
            starts - np.arange(len(starts)),
            source_ids,
            starts - source_starts,
        )
        starts = starts[run_starts]
        lengths = run_lengths + self.min_words - 1
        repeats = to_struct_array(
            start=chunk.place[starts],
            length=lengths,
            source_id=source_ids[run_starts],
            source_start=source_starts[run_starts],
        )
        keep_mask = np.ones(len(chunk.hashes), bool)
        keep_mask[concat_ranges(starts, lengths)] = False
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text": chunk.words.joined(keep_mask),
                "n_words": chunk.words.counts,
                "n_removed": np.bincount(chunk.row[~keep_mask], minlength=len(docs)),
                "repeats": to_lists(
                    repeats, np.bincount(chunk.row[starts], minlength=len(docs))
                ),
            }
        )

    def _anchors(self, keys: np.ndarray) -> np.ndarray:
        """Reduce each fingerprint to its bucket and low 32 bits. False positives only cause unnecessary extensions."""
        return assign_buckets(keys, self.n_buckets) << 32 | keys & np.uint64(0xFFFFFFFF)


def _find_anchor_hits(bucket: int, probes: Entries) -> tuple[np.ndarray, Entries]:
    """Find probes whose anchor is a block in at least one document and occurs in more than one document."""
    block_anchors = np.unique(probes["anchor"][probes["role"] & _IS_BLOCK > 0])
    block_idx = lookup_indices(block_anchors, probes["anchor"])
    matched_idx = np.flatnonzero(block_idx >= 0)
    weighted_counts = np.bincount(
        block_idx[matched_idx],
        1 + (probes["role"][matched_idx] & _IS_SHARED),
        len(block_anchors),
    )
    hit_idx = matched_idx[weighted_counts[block_idx[matched_idx]] > 1]
    return hit_idx, {"anchor": np.uint64(bucket << 32) | probes["anchor"][hit_idx]}


def _find_earliest_sources(_: int, extensions: Entries) -> tuple[np.ndarray, Entries]:
    """Return each extension's earliest occurrence for every bundle that contains it in a later document."""
    group_ids, first_idx, _ = find_min_owners(extensions["key"], extensions["doc_id"])
    source_idx = first_idx[group_ids]
    duplicate_idx = np.flatnonzero(
        extensions["is_shared"]
        | (extensions["doc_id"] > extensions["doc_id"][source_idx])
    )
    return duplicate_idx, {
        name: extensions[name][source_idx[duplicate_idx]] for name in _SOURCE_FIELDS
    }
