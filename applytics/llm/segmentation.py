"""Sample distinct SentencePiece segmentations for subword regularisation using Gumbel top-k search.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is equivalent to sampling
without replacement. A* finds the top k without enumerating the rest, because the maximum perturbed score over a
set of paths is itself Gumbel-distributed, located at their total log probability, which the lattice gives exactly.

Because this heuristic is exact, the best child of a popped node inherits its priority and is popped next. Each
pop therefore expands directly to a complete path and pushes the alternative edges at each node onto the priority
queue, with priorities sampled below its own. The search is vectorised across all texts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from applytics.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    to_lists,
)
from applytics.llm.corpus import row_key, texts
from applytics.llm.lattice import Lattice, Vocabulary
from applytics.llm.words import iter_text_chunks
from applytics.sources.tables import repartition_for_parsing

# Log probabilities are summed in fixed point with this unit, so sums do not depend on the other texts in a batch.
_LOG_UNIT = 2.0**-32

_SAMPLES_SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text, or all of them if fewer exist.

    Returns one row per input row and ``sample`` (1-based, in sampling order), with ``doc_id``, ``ids``,
    ``log_prob``, ``log_inclusion`` and ``round_trip`` (whether the ids decode back to the original text).
    ``log_inclusion`` is the log probability that the segmentation is included in the sample; weighting by
    probability / inclusion probability gives unbiased estimates. A smaller ``alpha`` gives more diverse samples.

    Samples depend only on ``seed`` and the row's id and text, never on partitioning or retries. The noise
    breaks ties between equally likely segmentations. Null and empty texts have a single, empty segmentation.
    Null ids are passed through, and duplicate rows get the same samples. Empty input returns no rows.
    Other columns are ignored.
    """
    if n_samples < 1 or alpha < 0:
        raise ValueError("n_samples must be positive, and alpha not negative")
    seeded_df = repartition_for_parsing(texts(docs)).withColumn(
        "seed", xxhash64(row_key(), lit(seed))
    )
    sample_fn = partial(
        _sample_batches,
        vocabulary=Vocabulary(model_path),
        n_samples=n_samples,
        alpha=alpha,
    )
    return seeded_df.mapInArrow(sample_fn, _SAMPLES_SCHEMA)


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array returns null; null and control ids are skipped."""
    vocabulary = Vocabulary(model_path)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        n_ids = np.diff(
            lengths_to_offsets(flat_ids.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
        )
        return pc.if_else(
            id_lists.is_valid(),
            vocabulary.decode(flat_ids.drop_null().to_numpy(), n_ids),
            None,
        )

    return make_valid_utf8(decode(ids).cast("string"))


def _sample_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    n_samples: int,
    alpha: float,
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches):
        search = _PerturbedAStar(
            Lattice(vocabulary, docs["text"], alpha),
            docs["seed"].to_numpy().view(np.uint64),
            n_samples,
        )
        with np.errstate(divide="ignore", over="ignore"):
            samples = [search.next_path() for _ in range(n_samples)]
            log_inclusions = [
                _log_inclusion_prob(log_prob, search.best_priority())
                for _, _, _, log_prob in samples
            ]
        for sample_num, ((has_path, ids, n_ids, log_prob), log_inclusion) in enumerate(
            zip(samples, log_inclusions), 1
        ):
            columns = {
                "doc_id": docs["doc_id"],
                "sample": np.full(len(docs), sample_num, np.int32),
                "ids": to_lists(ids, n_ids),
                "log_prob": log_prob,
                "log_inclusion": log_inclusion,
                "round_trip": pc.equal(
                    vocabulary.decode(ids, n_ids), docs["text"].cast(pa.binary())
                ),
            }
            yield (
                pa.record_batch(columns)
                if has_path.all()
                else pa.record_batch(columns).filter(has_path)
            )


def _log_inclusion_prob(log_prob: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a perturbed score exceeds ``threshold``, the highest unsampled score."""
    margin = log_prob - threshold
    return np.where(margin < -30, margin, np.log(-np.expm1(-np.exp(margin))))


class _PerturbedAStar:
    """Gumbel-perturbed A* search over a batch of texts.

    Each entry in the priority queue (``_agenda``) represents all paths that share a prefix with an earlier path,
    ``parent``, up to position ``place`` and then branch off on an edge not in the ``tried`` bitmask. ``log_reach``
    is the log probability of that prefix. The queue has one row per text, pruned to entries that can still be popped.
    """

    _ENTRY = np.dtype(
        [
            ("priority", "f8"),
            ("parent", "i8"),
            ("place", "i8"),
            ("tried", "i8"),
            ("log_reach", "f8"),
        ]
    )

    def __init__(self, lattice: Lattice, seeds: np.ndarray, n_samples: int):
        self._lattice = lattice
        self._seeds = seeds
        self._paths = []
        self._agenda = self._blank_entries(n_samples + 1)
        self._agenda["priority"][:, 0] = _gumbel_noise(self._fresh_seeds())

    def best_priority(self) -> np.ndarray:
        return self._agenda["priority"][:, 0]

    def next_path(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pop each text's best entry and expand it to a complete path.

        Returns a mask of texts that had a path left, the flattened ids, and each text's id count and log probability.
        """
        lattice = self._lattice
        popped = self._agenda[:, 0].copy()
        has_path = popped["priority"] > -np.inf
        path = np.full(lattice.text_starts[-1], -1, np.int32)
        branch_positions = np.full(len(popped), -1)
        self._agenda["priority"][:, 0] = -np.inf
        branch_seeds = self._fresh_seeds()
        for parent_idx, parent_path in enumerate(self._paths):
            rows = np.flatnonzero(has_path & (popped["parent"] == parent_idx))
            branch_positions[rows] = positions = popped["place"][rows]
            prefix_idx = concat_ranges(
                lattice.text_starts[rows], positions - lattice.text_starts[rows]
            )
            path[prefix_idx] = parent_path[prefix_idx]
            path[positions], self._agenda[rows, 0] = self._branch(
                popped[rows], parent_path[positions], branch_seeds[rows]
            )
        lattice.complete(path, self._fresh_seeds())

        positions = np.flatnonzero(path >= 0)
        edges = path[positions]
        offsets = np.searchsorted(positions, lattice.text_starts)
        cum_log_probs = lengths_to_offsets(
            np.rint(lattice.log_chance[edges] / _LOG_UNIT).astype(np.int64)
        )
        row_idx = element_row_indices(np.diff(offsets))
        prefix_log_probs = (
            cum_log_probs[:-1] - cum_log_probs[offsets][row_idx]
        ) * _LOG_UNIT
        prefix_log_probs[positions <= branch_positions[row_idx]] = -np.inf
        self._push(row_idx, positions, edges, prefix_log_probs, popped["priority"])
        self._paths.append(path)
        return (
            has_path,
            lattice.piece[edges],
            np.diff(offsets),
            np.diff(cum_log_probs[offsets]) * _LOG_UNIT,
        )

    def _branch(
        self, entries: np.ndarray, parent_edges: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one untried edge per entry. Returns the sampled edges and updated entries for the remaining edges."""
        lattice = self._lattice
        nodes = lattice.source[parent_edges]
        edge_offsets = np.arange(lattice.degree[nodes].max(initial=1))
        is_untried = (edge_offsets < lattice.degree[nodes, None]) & (
            entries["tried"][:, None] >> edge_offsets & 1 == 0
        )
        log_probs = lattice.log_chance.take(
            lattice.first_edge[nodes, None] + edge_offsets, mode="clip"
        )
        log_probs = np.where(is_untried, log_probs, -np.inf)
        chosen = (
            log_probs
            + _gumbel_noise(seeds[:, None] + (edge_offsets + 1).view(np.uint64))
        ).argmax(axis=1)
        log_probs[np.arange(len(chosen)), chosen] = -np.inf
        remaining_log_prob = entries["log_reach"] + np.logaddexp.reduce(
            log_probs, axis=1
        )
        entries["priority"] = _truncate_gumbel(
            entries["priority"], remaining_log_prob + _gumbel_noise(seeds)
        )
        entries["tried"] |= 1 << chosen
        return lattice.first_edge[nodes] + chosen, entries

    def _push(
        self,
        row_idx: np.ndarray,
        positions: np.ndarray,
        edges: np.ndarray,
        prefix_log_probs: np.ndarray,
        max_priority: np.ndarray,
    ) -> None:
        """Enqueue the alternative edges along a path, and prune entries that can no longer reach the top k."""
        lattice = self._lattice
        capacity = self._agenda.shape[1] - 1
        base_counters = self._fresh_seeds() - lattice.text_starts[:-1].view(np.uint64)
        alt_log_probs = np.log(-np.expm1(np.minimum(lattice.log_chance[edges], 0)))
        scores = (
            prefix_log_probs
            + alt_log_probs
            + _gumbel_noise(base_counters[row_idx] + positions.view(np.uint64))
        )
        new_entries = self._blank_entries(capacity)
        for column in new_entries.T:
            max_scores = np.full(len(max_priority), -np.inf)
            np.maximum.at(max_scores, row_idx, scores)
            top_idx = np.flatnonzero(
                (scores == max_scores[row_idx]) & (scores > -np.inf)
            )
            column["priority"], column["parent"] = _truncate_gumbel(
                max_priority, max_scores
            ), len(self._paths)
            column["place"][row_idx[top_idx]], column["log_reach"][row_idx[top_idx]] = (
                positions[top_idx],
                prefix_log_probs[top_idx],
            )
            column["tried"][row_idx[top_idx]] = (
                1 << edges[top_idx] - lattice.first_edge[lattice.source[edges[top_idx]]]
            )
            scores[top_idx] = -np.inf
        merged = np.concatenate([self._agenda, new_entries], axis=1)
        self._agenda = np.take_along_axis(
            merged,
            np.argsort(-merged["priority"], axis=1, kind="stable")[:, :capacity],
            1,
        )

    def _blank_entries(self, width: int) -> np.ndarray:
        entries = np.zeros((len(self._seeds), width), self._ENTRY)
        entries["priority"] = -np.inf
        return entries

    def _fresh_seeds(self) -> np.ndarray:
        self._seeds = mix64(self._seeds ^ GOLDEN_RATIO_64)
        return self._seeds


def _gumbel_noise(counters: np.ndarray) -> np.ndarray:
    """Generate standard Gumbel noise as a pure function of each counter."""
    return -np.log(-np.log(((mix64(counters) >> 12).view(np.int64) + 0.5) * 2.0**-52))


def _truncate_gumbel(upper_bound: np.ndarray, gumbel: np.ndarray) -> np.ndarray:
    """Convert a Gumbel sample to a truncated Gumbel sample, conditioned to be below ``upper_bound``."""
    return -np.logaddexp(-upper_bound, -gumbel)
