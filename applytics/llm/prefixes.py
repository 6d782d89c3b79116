"""Prefix filtering: generate candidates for a Jaccard similarity join from each set's rarest shingles.

Sort all shingles by ascending document frequency. If a set of n shingles and a larger set have a Jaccard similarity
of t, their rarest common shingle is among the first (1 - t) / (1 + t) * n + 1 of the smaller set, its *index prefix*,
and among the first (1 - t) * n + 1 of either set, its *probe prefix*. Boilerplate sorts last, so sharing it does
not make two sets candidates.

A shingle in one set's index prefix and another's probe prefix has a *pivot*: the set with the lowest digest among
those that have it in their index prefix. Each set is assigned to the candidate groups of the pivots in its probe
prefix. Similar sets therefore share a group, and most sets belong to none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from applytics.llm.arrays import concat_ranges, find_runs, to_lists
from applytics.llm.bundles import (
    BundledCorpus,
    Entries,
    answer,
    assign_buckets,
    find_min_owners,
)
from applytics.llm.corpus import stored
from applytics.llm.shingles import ShingleSets
from applytics.llm.words import iter_text_chunks
from applytics.sources.scratch import release

# Shingles are counted by bucket plus 32 hash bits. A collision only degrades the ordering, not correctness.
_OCCURRENCE_FIELDS = {"bits": np.uint32, "count": np.uint8}
_FREQUENCY_FIELDS = {"code": np.uint64, "commonness": np.uint8}
_PREFIX_FIELDS = {"key": np.uint64, "holder": np.int64, "is_shared": np.bool_}
_PIVOT_FIELDS = {"key": np.uint64, "holder": np.int64}

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_hash long, set_check long, pivots array<long>, text string"


def with_pivots(
    bundles: BundledCorpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized table of each row's ``n_shingles``, two-part shingle set digest and ``pivots``.

    ``text`` is null for rows without pivots.
    """
    prefix_filter = _PrefixFilter(shingle_words, threshold, bundles.count)
    frequencies = stored(
        answer(
            bundles.send(prefix_filter.sightings, _OCCURRENCE_FIELDS),
            _OCCURRENCE_FIELDS,
            _count_shingle_frequencies,
            _FREQUENCY_FIELDS,
        )
    )
    pivots = answer(
        bundles.follow_up(
            frequencies, _FREQUENCY_FIELDS, prefix_filter.claims, _PREFIX_FIELDS
        ),
        _PREFIX_FIELDS,
        _select_pivots,
        _PIVOT_FIELDS,
    )
    replies = frequencies.withColumns(dict.fromkeys(_PIVOT_FIELDS, lit(b"")))
    replies = replies.unionByName(
        pivots.withColumns(dict.fromkeys(_FREQUENCY_FIELDS, lit(b"")))
    )
    signatures = stored(
        bundles.receive(
            replies,
            _FREQUENCY_FIELDS | _PIVOT_FIELDS,
            prefix_filter.describe,
            _SIGNATURE_SCHEMA,
        )
    )
    release(frequencies)
    return signatures


def _count_shingle_frequencies(
    bucket: int, sightings: Entries
) -> tuple[np.ndarray, Entries]:
    """Return the log-scaled document frequency of each shingle found in multiple rows to the bundles that sent it."""
    group_ids, _ = pd.factorize(sightings["bits"])
    totals = np.bincount(group_ids, sightings["count"])[group_ids]
    shared_indices = np.flatnonzero(totals > 1)
    codes = np.uint64(bucket << 32) | sightings["bits"][shared_indices]
    return shared_indices, {
        "code": codes,
        "commonness": 2 * np.log2(totals[shared_indices]),
    }


def _select_pivots(_: int, claims: Entries) -> tuple[np.ndarray, Entries]:
    group_ids, min_indices, is_shared = find_min_owners(claims["key"], claims["holder"])
    is_shared[group_ids[claims["is_shared"]]] = True
    matched_indices = np.flatnonzero(
        (is_shared & (claims["holder"][min_indices] < 0))[group_ids]
    )
    return matched_indices, {
        name: claims[name][min_indices[group_ids[matched_indices]]]
        for name in _PIVOT_FIELDS
    }


@dataclass(frozen=True)
class _PrefixFilter:
    """The three passes over each bundle: count shingles, emit prefixes and build signatures."""

    shingle_words: int
    threshold: Fraction
    n_buckets: int

    def sightings(self, docs: pa.Table) -> tuple[np.ndarray, Entries]:
        tokens = [
            ShingleSets(chunk["text"], self.shingle_words).tokens
            for chunk in iter_text_chunks([docs])
        ]
        codes = np.sort(self._codes(np.concatenate(tokens)))
        run_starts, counts = find_runs(codes)
        return codes[run_starts] >> 32, {
            "bits": codes[run_starts],
            "count": np.minimum(counts, 255),
        }

    def claims(
        self, docs: pa.Table, frequencies: Entries
    ) -> tuple[np.ndarray, Entries]:
        """Emit prefix shingles. ``holder`` is the set digest, made negative in the index prefix so it sorts first."""
        chunk_entries = [
            (
                tokens,
                (sets.digest()[row] & np.iinfo(np.int64).max)
                ^ -in_index_prefix.astype(np.int64),
            )
            for _, sets, row, tokens, in_index_prefix in self._prefixes(
                docs, frequencies
            )
        ]
        keys, owners = map(np.concatenate, zip(*chunk_entries))
        _, min_indices, is_shared = find_min_owners(keys, owners)
        entries = {
            "key": keys[min_indices],
            "holder": owners[min_indices],
            "is_shared": is_shared,
        }
        return assign_buckets(keys[min_indices], self.n_buckets), entries

    def describe(self, docs: pa.Table, replies: Entries) -> pa.Table:
        signatures = []
        key_index = pd.Index(replies["key"])
        for chunk, sets, row, tokens, _ in self._prefixes(docs, replies):
            reply_indices = key_index.get_indexer(tokens)
            row_pivots = pd.DataFrame(
                {
                    "row": row[reply_indices >= 0],
                    "pivot": replies["holder"][reply_indices[reply_indices >= 0]],
                }
            )
            row_pivots = row_pivots.drop_duplicates().sort_values(["row", "pivot"])
            n_pivots = np.bincount(row_pivots["row"], minlength=len(chunk))
            columns = {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sets.sizes,
                "set_hash": sets.digest(),
                "set_check": sets.digest(seed=1),
                "pivots": to_lists(row_pivots["pivot"].to_numpy(), n_pivots),
                "text": chunk["text"].take(
                    pa.array(np.arange(len(chunk)), mask=n_pivots == 0)
                ),
            }
            signatures.append(pa.table(columns))
        return pa.concat_tables(signatures)

    def _codes(self, tokens: np.ndarray) -> np.ndarray:
        return assign_buckets(tokens, self.n_buckets) << 32 | tokens & 0xFFFFFFFF

    def _prefixes(
        self, docs: pa.Table, frequencies: Entries
    ) -> Iterator[tuple[pa.Table, ShingleSets, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk, its sets, and the row, token and index-prefix flag of each shared probe-prefix shingle."""
        code_index, (numerator, denominator) = (
            pd.Index(frequencies["code"]),
            self.threshold.as_integer_ratio(),
        )
        for chunk in iter_text_chunks([docs]):
            sets = ShingleSets(chunk["text"], self.shingle_words)
            frequency_indices = code_index.get_indexer(self._codes(sets.tokens))
            n_unique = np.bincount(
                sets.row[frequency_indices < 0], minlength=len(chunk)
            )
            probe_length, index_length = (
                sets.sizes * (denominator - numerator) // divisor + 1
                for divisor in (denominator, denominator + numerator)
            )
            shared_indices = np.flatnonzero(
                (frequency_indices >= 0) & (n_unique < probe_length)[sets.row]
            )
            row = sets.row[shared_indices]
            tokens = sets.tokens[shared_indices]
            # Break ties on the byte-swapped hash; otherwise all prefixes would be skewed into the lowest buckets.
            tokens = tokens[
                np.lexsort(
                    (
                        tokens.byteswap(),
                        row << 8
                        | frequencies["commonness"][frequency_indices[shared_indices]],
                    )
                )
            ]
            ranks = concat_ranges(n_unique, np.bincount(row, minlength=len(chunk)))
            in_probe_prefix = ranks < probe_length[row]
            yield chunk, sets, row[in_probe_prefix], tokens[in_probe_prefix], (
                ranks < index_length[row]
            )[in_probe_prefix]
