"""SentencePiece vocabulary and segmentation lattice for a batch of texts.

All operations work on UTF-8 bytes, with the SentencePiece space marker replaced by a space. Characters without
a piece of their own fall back to byte pieces, so every path through the lattice decodes losslessly.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from applytics.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_runs,
    to_binary,
)

SPACE_MARKER = "▁"
# Probabilities are stored as fixed-point integers of this precision, so sums do not depend on the rest of the batch.
_PROB_BITS = 48


class Vocabulary:
    """The vocabulary of a lossless SentencePiece model, i.e. one with byte fallback and no normalization.

    Unigram model scores are already log probabilities. BPE scores are only ranks, so they are
    converted to probabilities using Zipf's law.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        round_trip_text = " A  ﬁ\té "
        if (
            not all(model.is_byte(self.byte_ids.tolist()))
            or model.decode(model.encode(round_trip_text)) != round_trip_text
        ):
            raise ValueError(
                f"{model_path} normalizes text or lacks byte fallback, so it cannot decode exactly"
            )
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(SPACE_MARKER) else ""
        )

        special_predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_text = ~np.any([predicate(ids) for predicate in special_predicates], axis=0)
        piece_texts = [
            (
                model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
                if is_text[piece_id]
                else ""
            )
            for piece_id in ids
        ]
        pieces = [text.encode() for text in piece_texts]
        self.is_character = np.array([len(text) == 1 for text in piece_texts])
        self.log_probs = _compute_log_probs(np.array(model.get_score(ids)), is_text)
        self._index(pieces)
        for byte, piece_id in enumerate(self.byte_ids):
            pieces[piece_id] = bytes([byte])
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(piece) for piece in pieces], np.int32)

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte. State 0 is the root and is also returned when there is no transition."""
        return self._transitions.get_indexer(states << 8 | next_bytes) + 1

    def decode(self, ids: np.ndarray, n_ids: np.ndarray) -> pa.Array:
        """Decode concatenated token ids to bytes, given ``n_ids`` ids per text. Control ids produce no output."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.lengths):
            raise ValueError("an id lies outside the vocabulary")
        data, lengths = from_binary(to_binary(self._bytes, self.lengths).take(ids))
        decoded = to_binary(
            data, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_ids)])
        )
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)

    def _index(self, pieces: list[bytes]) -> None:
        transitions, piece_by_state = {}, {}
        self.is_joined = np.zeros(1 << 16, bool)
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self.is_joined[
            [
                left << 8 | right
                for piece in pieces
                for left, right in zip(piece, piece[1:])
            ]
        ] = True
        self._transition_keys = np.array(list(transitions))
        self.piece_at = np.array(
            [-1, *(piece_by_state.get(state, -1) for state in transitions.values())],
            np.int32,
        )

    @cached_property
    def _transitions(self) -> pd.Index:
        return pd.Index(self._transition_keys)


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities raised to ``alpha``.

    Texts are concatenated, and a *position* is a byte offset into the result. They are split wherever two adjacent
    bytes never occur together in a piece, giving short segments that are tokenized independently. Identical segments
    share nodes. An *edge* is a piece starting at a node, and ``log_chance`` is its log probability conditioned on that
    node. A *path* is an array holding the chosen edge at each position where a piece starts, and -1 elsewhere.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, "")
        data, text_lengths = from_binary(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        self.text_starts = lengths_to_offsets(text_lengths)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.is_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_starts] = True
        self._cuts = np.flatnonzero(is_boundary)
        segments = to_binary(data, np.diff(self._cuts)).dictionary_encode()
        segment_bytes, lengths = from_binary(segments.dictionary)
        self._entry_nodes = lengths_to_offsets(lengths)[segments.indices.to_numpy()]
        bytes_left = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        self._add_edges(vocabulary, segment_bytes, bytes_left)
        self._weigh_edges(alpha * vocabulary.log_probs[self.piece], bytes_left)

    def complete(self, path: np.ndarray, seeds: np.ndarray) -> None:
        """Sample the missing edges of ``path`` in place. Each draw is seeded by its text's seed and offset in that text."""
        text_indices = element_row_indices(
            np.diff(np.searchsorted(self._cuts, self.text_starts))
        )
        positions = self._cuts[:-1]
        nodes = self._entry_nodes
        base_seeds = (seeds - self.text_starts[:-1].view(np.uint64))[text_indices]
        while len(positions):
            draws = mix64(base_seeds + positions.view(np.uint64)) >> 64 - _PROB_BITS
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self._chance_up_to[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._chance_up_to[edges[pending]]]
            existing_edges = path[positions]
            path[positions] = edges = np.where(
                existing_edges >= 0, existing_edges, edges
            )
            nodes = self._target[edges]
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active] + self._length[edges[active]]
            nodes = nodes[active]
            base_seeds = base_seeds[active]

    def _add_edges(
        self, vocabulary: Vocabulary, segment_bytes: np.ndarray, bytes_left: np.ndarray
    ) -> None:
        """Build edges by traversing the trie from all nodes at once.

        Each node's edges are stored longest first, which usually puts the most probable edge first.
        """
        nodes = np.arange(len(segment_bytes))
        states = np.zeros(len(segment_bytes), np.int64)
        matches = []
        needs_fallback = np.ones(len(segment_bytes), bool)
        while len(nodes):
            states = vocabulary.step(states, segment_bytes[nodes + len(matches)])
            matched = np.flatnonzero((pieces := vocabulary.piece_at[states]) >= 0)
            matches.append((sources := nodes[matched], pieces := pieces[matched]))
            needs_fallback[sources[vocabulary.is_character[pieces]]] = False
            active = np.flatnonzero((states > 0) & (bytes_left[nodes] > len(matches)))
            nodes, states = nodes[active], states[active]
        matches.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_ids[segment_bytes[needs_fallback]],
            ),
        )

        self.degree = np.bincount(
            np.concatenate([sources for sources, _ in matches]),
            minlength=len(segment_bytes),
        )
        self.first_edge, self.source = lengths_to_offsets(
            self.degree
        ), element_row_indices(self.degree).astype(np.int32)
        self.piece, next_slot = (
            np.empty(len(self.source), np.int32),
            self.first_edge[:-1].copy(),
        )
        for sources, pieces in reversed(matches):
            self.piece[next_slot[sources]] = pieces
            next_slot[sources] += 1
        self._length = vocabulary.lengths[self.piece]
        self._target = np.where(
            self._length < bytes_left[self.source], self.source + self._length, -1
        )

    def _weigh_edges(self, scores: np.ndarray, bytes_left: np.ndarray) -> None:
        """Compute edge probabilities with a backward pass that sums path weights from each node to its segment's end."""
        log_beta, self.log_chance = np.zeros(len(bytes_left) + 1), scores
        backward_order = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        for start, n_nodes in zip(*find_runs(bytes_left[backward_order])):
            nodes = backward_order[start : start + n_nodes]
            degree = self.degree[nodes]
            edges = concat_ranges(self.first_edge[nodes], degree)
            offsets = lengths_to_offsets(degree)[:-1]
            weights = scores[edges] + log_beta[self._target[edges]]
            max_weights = np.maximum.reduceat(weights, offsets)
            log_beta[nodes] = max_weights + np.log(
                np.add.reduceat(
                    np.exp(weights - np.repeat(max_weights, degree)), offsets
                )
            )
            self.log_chance[edges] = weights - np.repeat(log_beta[nodes], degree)
        # The cumulative sum may overflow, but differences within a node are still correct under wraparound.
        cumulative = lengths_to_offsets(
            np.ldexp(np.exp(self.log_chance), _PROB_BITS).astype(np.int64)
        )
        self._chance_up_to = (
            cumulative[1:] - np.repeat(cumulative[self.first_edge[:-1]], self.degree)
        ).view(np.uint64)
        self._chance_up_to[self.first_edge[1:] - 1] = 1 << _PROB_BITS


def _compute_log_probs(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Return the log probability of each piece id. Byte and special pieces get that of the rarest text piece."""
    text_scores = scores[is_text]
    if (text_scores == text_scores.round()).all():
        zipf = 1 / (1 + np.argsort(np.argsort(-text_scores, kind="stable")))
        text_scores = np.log(zipf / zipf.sum())
    log_probs = np.full(len(scores), text_scores.min())
    log_probs[is_text] = text_scores
    return log_probs
