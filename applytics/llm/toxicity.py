"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

The model is a logistic regression on hashed word and word-prefix frequencies. In labelled data, identity terms
often appear mostly in abusive text, so a naive fit also flags neutral mentions. To counter this, each labelled
sentence that mentions an identity term is paired with a counterfactual that substitutes another term, and the
squared difference between their logits is added to the loss.

Spark draws a bounded training sample, computes each feature's log-count ratio and vectorizes the texts. Only the
fit on the resulting sparse matrix runs on the driver. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from applytics.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    sliding_uint64,
    lengths_to_offsets,
    element_row_indices,
    find_runs,
    slice_by_budget,
    to_binary,
)
from applytics.llm.corpus import stored, texts
from applytics.llm.words import PREFIX_BYTE_MASKS, TokenizedTexts, iter_text_chunks
from applytics.sources.scratch import scratch_scope
from applytics.sources.tables import repartition_for_parsing

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "arabs",
        "hispanics",
        "indians",
        "mexicans",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
)

_SLOT_BITS = 22
_PREFIX_BYTES = range(4, 9)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII punctuation from the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# A feature's value is the square root of its count per 100 words, as float16. This is the floor on the word count.
_MIN_WORDS = 25
# Additive smoothing: a per-class pseudocount that keeps a few chance occurrences from inflating the log-count ratio.
_SMOOTHING = 2.0
# Lets a feature receive some weight even if it is no more frequent in toxic texts.
_MIN_EVIDENCE = 0.1
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")

_FETCH_BATCH_ROWS = 2000
_ENTRIES_PER_CHUNK = 1 << 18
_LBFGS_HISTORY_SIZE = 5

_VECTOR_SCHEMA = "columns binary, values binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The training matrix has at most ``max_rows`` texts and ``max_rows`` counterfactual pairs, both sampled by hash,
    and one column per feature found in those texts. ``fairness`` is the coefficient of the counterfactual penalty,
    and ``weight_decay`` is the L2 regularization strength. Training stops once the relative decrease in loss per
    step stays below ``tolerance``.
    """

    max_rows: int = 20_000
    fairness: float = 1.0
    weight_decay: float = 1e-3
    tolerance: float = 1e-3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Model with one weight per hashed feature in ``slots``, trained with ``n_pairs`` counterfactual pairs."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    n_pairs: int

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored on the bias alone."""

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorizer = _FeatureVectorizer(self.slots)
            for batch in batches:
                chunks = iter_text_chunks([pa.table({"text": batch})])
                chunk_scores = [
                    vectorizer.of(chunk["text"]).dot(self.weights) for chunk in chunks
                ]
                yield pa.array(
                    _sigmoid(np.concatenate([[], *chunk_scores]) + self.bias)
                )

        return predict_proba(coalesce(text.cast("string"), lit("")))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and null ids are ignored. An id with both labels counts as toxic, and an id with several texts
    uses the lexicographically smallest, so duplicate rows count once. With no labelled texts, every score is 0.5.
    """
    with scratch_scope():
        sample = stored(_sample_labelled_docs(docs, labels, config.max_rows))
        class_counts = dict(sample.groupBy("toxic").count().collect())
        slots, log_ratios = _compute_log_count_ratios(
            sample, class_counts.get(1, 0), class_counts.get(0, 0)
        )
        vectors = sample.mapInArrow(
            partial(_vectorize, slots=slots),
            f"doc_id long, toxic int, {_VECTOR_SCHEMA}",
        )
        compute_deltas = partial(
            _counterfactual_deltas, slots=slots, identity_terms=config.identity_terms
        )
        deltas = sample.mapInArrow(compute_deltas, f"lot long, {_VECTOR_SCHEMA}")
        deltas = deltas.orderBy(*deltas.columns).limit(config.max_rows).toArrow()
        vectors, n_buckets = (
            stored(vectors),
            sum(class_counts.values()) // _FETCH_BATCH_ROWS + 1,
        )
        buckets = (
            vectors.filter(pmod(F.hash("doc_id"), n_buckets) == bucket_id)
            for bucket_id in range(n_buckets)
        )
        rows = pa.concat_tables(
            [
                bucket.coalesce(1).sortWithinPartitions("doc_id").toArrow()
                for bucket in buckets
            ]
        )
    log.info(
        "fitting %d features to %d texts and %d counterfactual pairs",
        len(slots),
        len(rows),
        len(deltas),
    )
    return ToxicityModel(
        slots, *_fit(rows, deltas, log_ratios, config), n_pairs=len(deltas)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row. The score depends only on the text, which is not truncated.

    Null ids and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    return repartition_for_parsing(texts(docs)).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(model.score(col("text")) < threshold)


@dataclass(frozen=True)
class _SparseMatrix:
    """CSR-style sparse matrix that stores row lengths instead of row offsets."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_cells(
        cls, keys: np.ndarray, values: np.ndarray, n_rows: int
    ) -> _SparseMatrix:
        return cls(
            keys & (1 << _SLOT_BITS) - 1,
            values,
            np.bincount(keys >> _SLOT_BITS, minlength=n_rows),
        )

    @classmethod
    def blocks(
        cls, vectors: pa.Table
    ) -> Iterator[tuple[_SparseMatrix, pa.RecordBatch]]:
        """Yield small blocks of rows as zero-copy views of the table."""
        for batch in vectors.to_batches():
            for row_slice in slice_by_budget(
                pc.binary_length(batch["values"]).to_numpy() // 2, _ENTRIES_PER_CHUNK
            ):
                rows = batch[row_slice]
                yield cls(
                    from_binary(rows["columns"], np.int32)[0],
                    *from_binary(rows["values"], np.float16),
                ), rows

    def as_vectors(self) -> dict[str, pa.Array]:
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float16)
        return {
            "columns": to_binary(columns, self.lengths),
            "values": to_binary(values, self.lengths),
        }

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        keys = np.concatenate(
            [
                element_row_indices(matrix.lengths) << _SLOT_BITS | matrix.columns
                for matrix in (self, other)
            ]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values]), len(keys)
        )
        return _SparseMatrix.from_cells(
            keys[values != 0], values[values != 0], len(self.lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = np.append(weights.take(self.columns) * self.values, 0)
        return np.add.reduceat(products, lengths_to_offsets(self.lengths)[:-1]) * (
            self.lengths > 0
        )

    def add_transposed_dot(self, row_weights: np.ndarray, out: np.ndarray) -> None:
        np.add.at(out, self.columns, np.repeat(row_weights, self.lengths) * self.values)


class _FeatureVectorizer:
    """Convert texts to sparse rows with one column per hash slot seen in the training sample.

    Other slots are dropped, since they cannot have a weight.
    """

    def __init__(self, slots: np.ndarray):
        self._columns = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._columns[slots] = np.arange(len(slots))

    def of(self, documents: pa.Array) -> _SparseMatrix:
        words = _words(documents)
        keys = _sorted_feature_keys(words)
        run_starts, counts = find_runs(keys)
        rows = keys[run_starts] >> _SLOT_BITS
        columns = self._columns[keys[run_starts] & (1 << _SLOT_BITS) - 1]
        per_hundred_words = 100 * counts / np.maximum(words.counts, _MIN_WORDS)[rows]
        is_known = columns >= 0
        lengths = np.bincount(rows[is_known], minlength=len(documents))
        return _SparseMatrix(
            columns[is_known],
            np.sqrt(per_hundred_words[is_known]).astype(np.float16),
            lengths,
        )


def _words(documents: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(
        pc.replace_substring_regex(pc.utf8_lower(documents), _UNICODE_PUNCTUATION, " "),
        _IS_WORD_BYTE,
    )


def _sorted_feature_keys(words: TokenizedTexts) -> np.ndarray:
    """Return sorted, bit-packed (text index, hash slot) keys for every word and its prefixes of several lengths."""
    row_keys = element_row_indices(words.counts) << _SLOT_BITS
    prefixes = sliding_uint64(words.data)[words.starts]
    features = [(row_keys, words.hashes())]
    for n_bytes in _PREFIX_BYTES:
        word_indices = np.flatnonzero(words.lengths >= n_bytes)
        features.append(
            (
                row_keys[word_indices],
                prefixes[word_indices] & PREFIX_BYTE_MASKS[n_bytes],
            )
        )
    return np.sort(
        np.concatenate(
            [
                rows | (keys * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)
                for rows, keys in features
            ]
        )
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    corpus = texts(docs)
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(corpus.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        corpus.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _compute_log_count_ratios(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted hash slots and the log ratio of their toxic to clean document frequencies."""
    class_ratio = (n_toxic + 1) / (n_clean + 1)
    log_ratio = F.log(
        (F.sum("n_toxic") + _SMOOTHING) / (F.sum("n_clean") * class_ratio + _SMOOTHING)
    ).alias("evidence")
    counts = sample.mapInArrow(
        _count_document_frequencies, "slot int, n_clean int, n_toxic int"
    )
    slot_ratios = counts.groupBy("slot").agg(log_ratio).toArrow().sort_by("slot")
    return slot_ratios["slot"].to_numpy(), slot_ratios["evidence"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each feature within one partition."""
    counts = np.zeros(2 << _SLOT_BITS, np.int32)
    for docs in iter_text_chunks(batches):
        keys = _sorted_feature_keys(_words(docs["text"]))
        rows, slots = np.divmod(keys[find_runs(keys)[0]], 1 << _SLOT_BITS)
        np.add.at(counts, 2 * slots + docs["toxic"].to_numpy()[rows], np.int32(1))
    seen_slots = np.flatnonzero(counts[::2] | counts[1::2]).astype(np.int32)
    yield pa.record_batch(
        {
            "slot": seen_slots,
            "n_clean": counts[2 * seen_slots],
            "n_toxic": counts[2 * seen_slots + 1],
        }
    )


def _vectorize(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vectorizer = _FeatureVectorizer(slots)
    for docs in iter_text_chunks(batches):
        vectors = vectorizer.of(docs["text"]).as_vectors()
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "toxic": docs["toxic"], **vectors}
        )


def _counterfactual_deltas(
    batches: Iterator[pa.RecordBatch],
    slots: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield the feature difference between each sentence that mentions an identity term and its counterfactual."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
        if group[1:]
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    vectorizer = _FeatureVectorizer(slots)
    term_regex = re.compile(pattern)

    def swap_terms(sentence: str, seed: int) -> str:
        return term_regex.sub(
            lambda match: substitutes[match[0]][seed % len(substitutes[match[0]])],
            sentence,
        )

    for docs in iter_text_chunks(batches) if substitutes else ():
        lowercased = pc.utf8_lower(docs["text"])
        candidates = lowercased.filter(
            pc.match_substring_regex(lowercased, pattern.replace(r"\b", ""))
        ).to_pylist()
        if sentences := [
            sentence
            for text in candidates
            for sentence in _SENTENCE_PATTERN.findall(text)
            if term_regex.search(sentence)
        ]:
            seeds = [zlib.crc32(sentence.encode()) for sentence in sentences]
            deltas = vectorizer.of(pa.array(sentences)).minus(
                vectorizer.of(pa.array(map(swap_terms, sentences, seeds)))
            )
            yield pa.record_batch({"lot": seeds, **deltas.as_vectors()})


def _fit(
    vectors: pa.Table, deltas: pa.Table, log_ratios: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the loss.

    Each weight is a learned coefficient times its feature's squared log-count ratio, with negative ratios clipped.
    Weight decay applies to the coefficient, so it shrinks weak features the most, and a text is not classified as
    toxic merely because it lacks benign words.
    """
    scale = (np.maximum(log_ratios, 0) + _MIN_EVIDENCE) ** 2
    n_texts, scale = max(1, len(vectors)), np.append(scale / scale.max(initial=1), 1)
    pair_weight = config.fairness / max(1, len(deltas))
    decay = config.weight_decay / n_texts
    labelled_blocks = [
        (block, rows["toxic"].to_numpy())
        for block, rows in _SparseMatrix.blocks(vectors)
    ]
    delta_blocks = [block for block, _ in _SparseMatrix.blocks(deltas)]

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        loss = decay * (params[:-1] @ params[:-1])
        grad = np.zeros(len(scale))
        for block, labels in labelled_blocks:
            logits = block.dot(weights) + weights[-1]
            errors = (_sigmoid(logits) - labels) / n_texts
            block.add_transposed_dot(errors, grad)
            grad[-1] += errors.sum()
            loss += (np.logaddexp(0, logits) - labels * logits).sum() / n_texts
        for block in delta_blocks:
            logit_diffs = block.dot(weights)
            block.add_transposed_dot(2 * pair_weight * logit_diffs, grad)
            loss += pair_weight * logit_diffs @ logit_diffs
        grad *= scale
        grad[:-1] += 2 * decay * params[:-1]
        return loss, grad

    weights = (
        _minimize_lbfgs(compute_loss_and_grad, np.zeros(len(scale)), config.tolerance)
        * scale
    )
    return weights[:-1], float(weights[-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS with backtracking line search."""
    (loss, grad), history, n_stalled_steps = (
        objective(params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        0,
    )
    while n_stalled_steps < 3 and grad @ grad > 1e-20:
        # Any descent direction is sufficient, so compute it in float32 to halve memory use.
        direction, alphas = -grad.astype(np.float32), []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / (grad_diff @ grad_diff)
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / curvature) * step
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction /= 2
        if (
            curvature := direction @ (grad_diff := (trial[1] - grad).astype(np.float32))
        ) > 0:
            history.append((direction, grad_diff, curvature))
        n_stalled_steps = (
            n_stalled_steps + 1 if loss - trial[0] <= tolerance * loss else 0
        )
        params, (loss, grad) = params + direction, trial
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
