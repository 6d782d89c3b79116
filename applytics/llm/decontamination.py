"""Find approximate matches of benchmark passages in a corpus using q-gram filtering and banded alignment.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least m - q + 1 - k * q of
its q-grams, and these lie on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore
counted in overlapping bands of diagonals, and only bands that reach this bound are aligned. There are no false
negatives within the edit budget. The benchmark is broadcast, so matching does not need to shuffle the corpus.

A passage may start at any character of an item. Adjacent passages have nearly the same q-grams, so they are
counted together, as one section of the item, and only aligned individually. The index stores each benchmark q-gram
once, using about ten bytes per character. It is built once and broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, pmod, struct, xxhash64, zeroifnull

from applytics.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_runs,
    slice_by_budget,
)
from applytics.llm.corpus import row_key, stored, texts, exclude_rows
from applytics.llm.words import PREFIX_BYTE_MASKS, iter_text_chunks
from applytics.sources.tables import repartition_for_parsing

CHARS_PER_PASS = 25_000_000
# Shorter items could match inside a longer word by chance, so they must match at word boundaries.
WORD_BOUNDARY_THRESHOLD = 20

_MAX_QGRAM_SIZE = 8
_SLOT_BITS = range(22, 25)
_SECTIONS_PER_PIECE = 1000
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 12
# Normalized texts contain no newlines, so a run of them prevents an alignment from spanning two documents.
_SEPARATOR = "\n"
# Matches a letter or digit, except in scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, CJK.
_WORD_CHAR_PATTERN = re.compile(
    "[^\\W_\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)

_MATCH_COLUMNS = ("passage_start", "n_chars", "end", "edits")
_LEAKS_SCHEMA = "row_key struct<doc_id long, text_hash long>, " + ", ".join(
    f"{name} long" for name in ("item_id", *_MATCH_COLUMNS)
)


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    passage_chars: int = 100,
    stride_chars: int = 20,
    error_rate: float = 0.1,
    chars_per_pass: int = CHARS_PER_PASS,
) -> DataFrame:
    """Find which passages of the ``benchmark`` (``item_id``, ``text``) occur in which documents.

    Both inputs are lowercased and their whitespace is collapsed. Any ``passage_chars`` consecutive characters of an
    item form a passage, and a shorter item is a single passage regardless of length. A passage matches a substring
    if their edit distance is at most ``error_rate`` times the passage length. With the defaults, any 100 characters
    of an item are found with up to 10 edits, as are any 90 copied exactly. An item shorter than
    ``WORD_BOUNDARY_THRESHOLD`` characters must start and end at word boundaries, in scripts that have them. Passages
    that start within one stride of ``stride_chars`` form a section; this does not affect which documents match.
    The corpus is scanned once per ``chars_per_pass`` benchmark characters, which bounds the index size per task.

    Returns one row per input row and matched section: ``row_key``, ``item_id``, the minimum ``edits``, the ``end``
    of the first such match, the first ``passage_start`` in the item that produces it, and the passage length,
    ``n_chars``, which can be used to weight the match. Offsets refer to the normalized text.

    Null and empty texts in either input never match, and long texts are not truncated. Null ids are passed
    through. Duplicate documents produce duplicate rows; duplicate items are counted once. If either input is
    empty, so is the result. Other columns are ignored.
    """
    if not 0 <= error_rate < 0.5 or not 1 <= stride_chars <= passage_chars:
        raise ValueError(
            "error_rate must be from 0 to below 0.5, and stride_chars from 1 to passage_chars"
        )
    config = _SearchConfig(passage_chars, stride_chars, error_rate)
    items_df = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).dropna(subset="text")
    pieces_df = stored(
        items_df.mapInArrow(
            config.cut_pieces, "item_id long, start long, text string"
        ).distinct()
    )
    n_passes = max(
        1, -(-(pieces_df.agg(F.sum(length("text"))).first()[0] or 0) // chars_per_pass)
    )
    corpus_df = repartition_for_parsing(texts(docs_df)).select(
        row_key().alias("row_key"), "text"
    )

    def run_pass(pass_id: int) -> DataFrame:
        shard = pieces_df.filter(pmod(xxhash64("*"), n_passes) == pass_id).toArrow()
        index = docs_df.sparkSession.sparkContext.broadcast(
            (shard.drop("text"), config.index(shard["text"].to_pylist()))
        )
        leaks_df = stored(
            corpus_df.mapInArrow(partial(_scan_batches, index=index), _LEAKS_SCHEMA)
        )
        index.destroy()
        return leaks_df

    return reduce(DataFrame.unionByName, map(run_pass, range(n_passes)))


def build_contamination_report(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Aggregate :func:`find_leaks` per input row: ``doc_id``, ``contaminated``, ``n_passages`` (one per section),
    the ``closest_item`` with its ``edits``, and the ``matched_chars`` of the longest passage.

    Ties are broken by the smallest item id. The last three columns are null for uncontaminated rows.
    """
    summary_df = (
        find_leaks(docs_df, benchmark, **options)
        .distinct()
        .groupBy("row_key")
        .agg(
            count("*").alias("n_passages"),
            F.min(struct("edits", "item_id")).alias("best"),
            F.max("n_chars").alias("matched_chars"),
        )
    )
    return (
        docs_df.select(row_key().alias("row_key"))
        .join(summary_df, "row_key", "left")
        .select(
            "row_key.doc_id",
            col("n_passages").isNotNull().alias("contaminated"),
            zeroifnull("n_passages").alias("n_passages"),
            col("best.item_id").alias("closest_item"),
            "best.edits",
            "matched_chars",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all columns."""
    return exclude_rows(docs_df, find_leaks(docs_df, benchmark, **options))


def _normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode_qgrams(text: np.ndarray, q: int) -> np.ndarray:
    """Encode the q-gram at each position as an integer by packing the low bytes of its ``q`` characters."""
    return sliding_uint64(text.astype(np.uint8)) & PREFIX_BYTE_MASKS[q]


def _hash_to_slots(qgrams: np.ndarray, n_slots: int) -> np.ndarray:
    return (qgrams * GOLDEN_RATIO_64 >> 65 - n_slots.bit_length()).view(np.int64)


def _is_inside_word(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    code_points, inverse = np.unique(
        np.stack([text[positions - 1], text[positions]]), return_inverse=True
    )
    return np.array(
        [bool(_WORD_CHAR_PATTERN.match(chr(code))) for code in code_points.tolist()],
        bool,
    )[inverse].all(axis=0)


@dataclass(frozen=True)
class _SearchConfig:
    """Parameters that define a passage and a match."""

    passage_chars: int
    stride_chars: int
    error_rate: float

    def cut_pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Normalize the items, splitting very long ones into overlapping pieces that have no passage in common."""
        step = _SECTIONS_PER_PIECE * self.stride_chars
        for items in iter_text_chunks(batches):
            records = [
                (row, start, text[start : start + step - 1 + self.passage_chars])
                for row, text in enumerate(
                    map(_normalize_text, items["text"].to_pylist())
                )
                for start in range(
                    0, max(bool(text), len(text) - self.passage_chars + 1), step
                )
            ]
            if records:
                rows, starts, pieces = map(list, zip(*records))
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(rows),
                        "start": starts,
                        "text": pieces,
                    }
                )

    def index(self, pieces: Sequence[str]) -> dict:
        """Build the q-gram index and return it as keyword arguments for :class:`_PassageMatcher`."""
        piece_sizes = np.array([len(piece) for piece in pieces], np.int64)
        characters = _to_code_points("".join(pieces))
        lengths = np.minimum(piece_sizes, self.passage_chars)
        offsets = lengths_to_offsets(piece_sizes)
        max_edits = np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)
        # Use the largest q for which the lemma still guarantees a shared q-gram.
        qgram_sizes = np.minimum(_MAX_QGRAM_SIZE, lengths // (max_edits + 1))
        n_sections = (piece_sizes - lengths) // self.stride_chars + 1
        piece_idx = element_row_indices(n_sections)
        starts = offsets[piece_idx] + concat_ranges(0, n_sections) * self.stride_chars

        def build_qgram_table(q: int) -> tuple[np.ndarray, np.ndarray]:
            counts = np.where(qgram_sizes == q, piece_sizes - q + 1, 0)
            n_slots = 1 << int(
                np.clip(int(counts.sum()).bit_length(), _SLOT_BITS[0], _SLOT_BITS[-1])
            )
            entries = np.empty(counts.sum(), np.int64)
            entry_offsets = lengths_to_offsets(counts)
            slot_counts = np.zeros(n_slots + 1, np.int32)
            for batch in slice_by_budget(piece_sizes, _HITS_AT_ONCE):
                positions = concat_ranges(offsets[batch], counts[batch])
                batch_start = offsets[batch.start]
                slots = _hash_to_slots(
                    _encode_qgrams(characters[batch_start : offsets[batch.stop]], q)[
                        positions - batch_start
                    ],
                    n_slots,
                )
                entries[entry_offsets[batch.start] : entry_offsets[batch.stop]] = (
                    slots << 32 | positions
                )
                np.add.at(slot_counts, slots + 1, np.int32(1))
            entries.sort()
            return slot_counts.cumsum(dtype=np.int32), entries.astype(np.int32)

        return {
            "characters": characters.astype(
                np.min_scalar_type(characters.max(initial=0))
            ),
            "piece_starts": offsets,
            "starts": starts,
            "ends": np.minimum(
                starts + self.stride_chars - 1 + self.passage_chars,
                offsets[piece_idx + 1],
            ),
            "lengths": lengths[piece_idx],
            "budgets": max_edits[piece_idx],
            "needed": (lengths + 1 - (max_edits + 1) * qgram_sizes)[piece_idx],
            "whole_words": (
                piece_sizes < min(WORD_BOUNDARY_THRESHOLD, self.passage_chars)
            )[piece_idx],
            "gram_tables": {
                q: build_qgram_table(q) for q in np.unique(qgram_sizes).tolist()
            },
        }


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast[tuple[pa.Table, dict]]
) -> Iterator[pa.RecordBatch]:
    pieces = index.value[0]
    matcher = _PassageMatcher(**index.value[1])
    for docs in iter_text_chunks(batches):
        matches = matcher.find(
            [_normalize_text(text) for text in docs["text"].to_pylist()]
        )
        section = matches["section"].to_numpy()
        piece_idx = (
            np.searchsorted(matcher.piece_starts, matcher.starts[section], "right") - 1
        )
        section_start = (
            pieces["start"].to_numpy()[piece_idx]
            + matcher.starts[section]
            - matcher.piece_starts[piece_idx]
        )
        matches["passage_start"], matches["n_chars"] = (
            section_start + matches["shift"],
            matcher.lengths[section],
        )
        keys = {
            "row_key": docs["row_key"].take(matches["row"].to_numpy()),
            "item_id": pieces["item_id"].take(piece_idx),
        }
        yield from pa.table(
            keys | {name: matches[name].to_numpy() for name in _MATCH_COLUMNS}
        ).to_batches()


@dataclass
class _PassageMatcher:
    """Vectorized approximate string matching for the passages of many sections.

    The pieces are concatenated in ``characters``. Each section has offsets into it (``starts``, ``ends``), a passage
    length, an edit budget and a minimum number of shared q-grams (``needed``). For each q-gram size, a hash table
    stores the offset of each slot's first entry and the q-gram positions sorted by slot.

    Q-gram hits are counted in bins of diagonals. A band is two adjacent bins, so bands overlap by half
    and every alignment within the edit budget lies entirely inside one of them.
    """

    characters: np.ndarray
    piece_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    whole_words: np.ndarray
    gram_tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        self._longest = (self.ends - self.starts).max(initial=1)
        self._bin_bits = int(self.budgets.max(initial=1)).bit_length()
        self._band_width = 2 << self._bin_bits
        self._is_used = {
            q: slot_offsets[1:] > slot_offsets[:-1]
            for q, (slot_offsets, _) in self.gram_tables.items()
        }

    def find(self, documents: Sequence[str]) -> pd.DataFrame:
        """Return the best match per ``row`` and ``section``, ranked by ``edits``, ``end`` and passage ``shift``."""
        gap = self._band_width
        margin = self._longest + 2 * self._band_width
        lengths = np.array([len(document) for document in documents])
        starts = margin + lengths_to_offsets(lengths + gap)[:-1]
        text = _to_code_points(
            _SEPARATOR * margin
            + (_SEPARATOR * gap).join(documents)
            + _SEPARATOR * margin
        )

        matches = [np.zeros((4, 0), np.int64)]
        for q in self.gram_tables:
            for section, diagonal in self._promising_bands(q, text, margin):
                for batch in slice_by_budget(
                    np.ones(len(section), np.int64), _BAND_BATCH_SIZE
                ):
                    matches.extend(
                        self._occurrences(text, section[batch], diagonal[batch])
                    )
        section, shift, end, edits = np.concatenate(matches, axis=1)
        row = np.searchsorted(starts, end) - 1
        matches_pdf = pd.DataFrame(
            {
                "row": row,
                "section": section,
                "shift": shift,
                "edits": edits,
                "end": end - starts[row],
            }
        )
        return matches_pdf.sort_values(["edits", "end", "shift"]).drop_duplicates(
            ["row", "section"]
        )

    def _promising_bands(
        self, q: int, text: np.ndarray, margin: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sections and first diagonals of the candidate bands, whose shared q-gram count reaches the bound.

        Q-grams that hash to the same slot are treated as equal, so collisions can only add candidates.
        """
        slot_offsets, entries = self.gram_tables[q]
        slots = _hash_to_slots(
            _encode_qgrams(text[margin:-margin], q), len(slot_offsets) - 1
        )
        positions = np.flatnonzero(self._is_used[q][slots])
        entry_starts = slot_offsets[slots[positions]]
        n_hits = slot_offsets[slots[positions] + 1] - slot_offsets[slots[positions]]
        positions += margin
        for batch in slice_by_budget(n_hits, _HITS_AT_ONCE // 4):
            # Overlap consecutive batches by the maximum match length.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + margin),
            )
            hits = entries[concat_ranges(entry_starts[batch], n_hits[batch])].astype(
                np.int64
            ) << 32 | positions[batch].repeat(n_hits[batch])
            hits.sort()
            benchmark_positions = hits >> 32
            text_positions = hits & 0xFFFFFFFF
            first_section = np.searchsorted(self.ends, benchmark_positions, "right")
            n_sections = (
                np.searchsorted(self.starts, benchmark_positions, "right")
                - first_section
            )
            section = concat_ranges(first_section, n_sections)
            diagonals = (
                np.repeat(text_positions - benchmark_positions, n_sections)
                + self.starts[section]
            )
            bins = np.sort(section << 32 | diagonals >> self._bin_bits)
            run_starts, bin_counts = find_runs(bins)
            bins = bins[run_starts]
            band_counts = bin_counts + np.append(
                np.where(np.diff(bins) == 1, bin_counts[1:], 0), 0
            )
            min_shared = self.needed[bins >> 32]
            bands = np.union1d(
                bins[band_counts >= min_shared], bins[bin_counts >= min_shared] - 1
            )
            yield bands >> 32, (bands & 0xFFFFFFFF) << self._bin_bits

    def _occurrences(
        self, text: np.ndarray, section: np.ndarray, diagonal: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the section, offset in the section, end and edit distance of each passage that matches in the bands."""
        # All passages of a section contain its middle, so prune bands where that alone exceeds the edit budget.
        max_shift = self.ends[section] - self.starts[section] - self.lengths[section]
        candidates = np.unique(
            self._align(
                text, section, diagonal, max_shift, self.lengths[section] - max_shift
            )[0]
        )
        n_passages = max_shift[candidates] + 1
        for batch in slice_by_budget(n_passages, _BAND_BATCH_SIZE):
            band = np.repeat(candidates[batch], n_passages[batch])
            shift = concat_ranges(0, n_passages[batch])
            match_idx, end, edits = self._align(
                text, section[band], diagonal[band], shift, self.lengths[section[band]]
            )
            yield np.stack([section[band[match_idx]], shift[match_idx], end, edits])

    def _align(
        self,
        text: np.ndarray,
        section: np.ndarray,
        diagonal: np.ndarray,
        shift: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute banded edit distances between substrings of sections and the text.

        An alignment may start and end anywhere, or only at word boundaries for ``whole_words`` sections. Returns the
        indices of the substrings within the edit budget, the end of each one's first best match, and its distance.
        """
        width = self._band_width
        window_starts = diagonal + shift
        offsets = np.arange(lengths.max() + self._band_width)[:, None]
        windows = text[window_starts + offsets]
        patterns = self.characters.take(
            self.starts[section] + shift + offsets[:-width], mode="clip"
        )
        costs, final_costs = np.zeros(
            (2, width, len(section)), np.min_scalar_type(self._longest + 3 * width)
        )

        def relax_insertions(band_costs: np.ndarray) -> np.ndarray:
            # Handle consecutive insertions by doubling the run length until the largest edit budget is covered.
            for run_length in (1 << bit for bit in range(self._bin_bits)):
                np.minimum(
                    band_costs[run_length:],
                    band_costs[:-run_length] + run_length,
                    out=band_costs[run_length:],
                )
            return band_costs

        def enforce_word_boundaries(
            band_costs: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            whole_word_idx = np.flatnonzero(self.whole_words[section])
            band_costs[:, whole_word_idx] += (
                width
                * _is_inside_word(text, positions[whole_word_idx] + offsets[:width])
            ).astype(band_costs.dtype)
            return band_costs

        costs = relax_insertions(enforce_word_boundaries(costs, window_starts))
        for position in range(lengths.max()):
            next_costs = costs + (
                windows[position : position + width] != patterns[position]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = relax_insertions(next_costs)
            np.copyto(final_costs, costs, where=lengths == position + 1)
        edits = enforce_word_boundaries(final_costs, window_starts + lengths).min(
            axis=0
        )
        match_idx = np.flatnonzero(edits <= self.budgets[section])
        return (
            match_idx,
            (window_starts + final_costs.argmin(axis=0) + lengths)[match_idx],
            edits[match_idx],
        )
