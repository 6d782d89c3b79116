"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Words are emitted by hidden states, which learn to represent features such as language or sentence position:

    P(word | state) = P(word class | state) * P(word | word class)

Words are grouped into classes by suffix. The second factor comes from the training word counts, a table that
grows with the corpus and stays distributed. Tying the first factor by class lets rare words share statistics
and keeps the HMM at a fixed size. Each Baum-Welch pass therefore reads two bytes per training word and shuffles
only the per-task expected counts. See :mod:`applytics.llm.markov` for the forward-backward recursions.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from applytics.llm.arrays import (
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    element_row_indices,
    to_struct_array,
    to_lists,
)
from applytics.llm.corpus import single_row_batches, stored, texts
from applytics.llm.markov import END_SYMBOL, HiddenMarkovModel
from applytics.llm.words import PREFIX_BYTE_MASKS, TokenizedTexts, iter_text_chunks
from applytics.operators.joins import lookup
from applytics.session import changed_settings
from applytics.sources.files import FileSystem
from applytics.sources.scratch import release
from applytics.sources.tables import repartition_for_parsing

log = logging.getLogger(__name__)

MAX_COMMON_WORDS = 1 << 18

_BLOCK_BYTES = 4 << 20
# Cap Arrow batches at just under one block to limit buffering in both the JVM and the Python worker.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES * 7 // 8)
}
_MAX_COMMON_WORD_LENGTH = 32
_SUFFIX_BYTES = 4

_BLOCKS_SCHEMA = (
    "symbols binary, words array<struct<word string, symbol int, count long>>"
)
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_words long, n_known long, log_counts double, log_classes double, rare array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: the number of hidden states, suffix hash classes and passes over the corpus.

    ``smoothing`` is added to every expected count, and ``seed`` controls the random initialization of the HMM.
    """

    n_states: int = 7
    n_classes: int = 65_535
    n_passes: int = 4
    smoothing: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_states < 1
            or not 1 <= self.n_classes < 1 << 16
            or self.smoothing <= 0
        ):
            raise ValueError(
                "n_states and smoothing must be positive, and n_classes from 1 to 65,535"
            )


@dataclass(frozen=True)
class LanguageModel:
    """An HMM over word classes (``chain``) and a materialized ``words`` table of ``word``, ``symbol`` and ``count``.

    A word's probability within its class is (count + 1) / ``class_sizes[symbol]``, which reserves one pseudocount
    for all out-of-vocabulary words. ``likelihoods`` holds the log10 likelihood of the class sequences before each pass.
    """

    chain: HiddenMarkovModel
    words: DataFrame
    class_sizes: np.ndarray
    n_texts: int
    n_words: int
    n_distinct: int
    likelihoods: tuple[float, ...]

    def write(self, path: str) -> None:
        """Save the model to the new directory ``path``. Metadata is written last, so a partial write cannot be loaded."""
        spark, (n_symbols, n_states) = (
            self.words.sparkSession,
            self.chain.emissions.shape,
        )
        emissions = to_lists(self.chain.emissions.ravel(), np.full(n_symbols, n_states))
        classes = pa.table(
            {
                "symbol": np.arange(n_symbols),
                "size": self.class_sizes,
                "emissions": emissions,
            }
        )
        spark.createDataFrame(classes).write.parquet(f"{path}/classes")
        self.words.write.parquet(f"{path}/words")
        metadata = {
            name: getattr(self, name)
            for name in ("n_texts", "n_words", "n_distinct", "likelihoods")
        }
        metadata["transitions"] = self.chain.transitions.tolist()
        FileSystem(spark, path).create_text(f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. Word counts are read lazily from ``path`` rather than collected to the driver."""
        metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        classes = spark.read.parquet(f"{path}/classes").toArrow().sort_by("symbol")
        emissions = (
            pc.list_flatten(classes["emissions"]).to_numpy().reshape(len(classes), -1)
        )
        hmm = HiddenMarkovModel(np.array(metadata.pop("transitions")), emissions)
        likelihoods = tuple(metadata.pop("likelihoods"))
        words = spark.read.parquet(f"{path}/words")
        return cls(
            hmm, words, classes["size"].to_numpy(), likelihoods=likelihoods, **metadata
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all words in ``docs``. Texts are read once and never shuffled.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to each text.
    A null or empty text yields only the end token. Duplicate rows are counted each time, and ids are ignored.
    Empty input gives uniform state and class probabilities and an empty vocabulary.
    """
    spark = docs.sparkSession
    with changed_settings(spark, _ARROW_BATCH_CONF):
        blocks = stored(
            repartition_for_parsing(texts(docs)).mapInArrow(
                partial(_pack_blocks, n_classes=config.n_classes), _BLOCKS_SCHEMA
            )
        )
    with single_row_batches(spark):
        word_counts = stored(
            blocks.select(inline("words"))
            .groupBy("word", "symbol")
            .agg(F.sum("count").alias("count"))
        )
    class_stats = (
        word_counts.groupBy("symbol").agg(F.sum("count"), count("*")).toArrow()
    )
    n_words, n_distinct = np.zeros((2, config.n_classes + 1), np.int64)
    n_words[class_stats[0].to_numpy()], n_distinct[class_stats[0].to_numpy()] = (
        class_stats[1],
        class_stats[2],
    )

    hmm = _initialize_hmm(n_words, config)
    likelihoods = []
    for iteration in range(config.n_passes):
        expected_counts, log_likelihood = _aggregate_expected_counts(blocks, hmm)
        hmm = expected_counts.normalized(config.smoothing)
        likelihoods.append(log_likelihood)
        log.info(
            "pass %d started from a log10 likelihood of %.6g",
            iteration + 1,
            log_likelihood,
        )
    release(blocks)
    totals = docs.count(), int(n_words.sum()), int(n_distinct.sum())
    return LanguageModel(
        hmm, word_counts, n_words + n_distinct + 1, *totals, tuple(likelihoods)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, *, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_tokens`` includes the end token, and ``n_known`` counts in-vocabulary tokens. ``score`` is the exact log10
    probability of the text, marginalized over all state sequences. ``base_score`` is a unigram baseline with add-one
    smoothing. Counts for up to ``common_words`` frequent words are broadcast and the rest are joined; this setting
    does not affect the result.

    A null or empty text is scored as a single end token, and texts are never truncated. Null ids and duplicate
    rows are preserved. Empty input returns no rows. Other columns are ignored.
    """
    word_counts = model.words.select("word", "count")
    top_words = _select_top_words(
        word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH),
        common_words,
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vars(model.chain), model.class_sizes, top_words)
    )
    scored = repartition_for_parsing(texts(docs)).mapInArrow(
        partial(_score_blocks, known=model_broadcast), _PARTIAL_SCORES_SCHEMA
    )
    with changed_settings(docs.sparkSession, _ARROW_BATCH_CONF):
        scored = stored(scored.withColumn("row", monotonically_increasing_id()))
    model_broadcast.destroy()

    rare_counts = lookup(
        scored.select("row", explode("rare").alias("word")),
        word_counts,
        ["word"],
        spread_by="row",
        how="inner",
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + zeroifnull("log_rare")
    vocab_size = model.n_distinct + (model.n_texts > 0)
    log_total = math.log10(model.n_words + model.n_texts + vocab_size + 1)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("n_rare") + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (log_counts + math.log10(model.n_texts + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        (log_counts + col("log_classes")).alias("score"),
    )


def hash_words_to_symbols(words: TokenizedTexts, n_classes: int) -> np.ndarray:
    """Hash each word's suffix to a 1-based class id. Short words hash separately from longer words ending in them."""
    n_bytes = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffixes = (
        sliding_uint64(words.data)[words.starts + words.lengths - n_bytes]
        & PREFIX_BYTE_MASKS[n_bytes]
    )
    capped_lengths = np.minimum(words.lengths, _SUFFIX_BYTES + 1).astype(np.uint64)
    return (
        1 + ((mix64(suffixes << 8 | capped_lengths) >> 32) * np.uint64(n_classes) >> 32)
    ).astype(np.uint16)


def _select_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent words, choosing the cutoff from a histogram of their counts.

    This avoids a sort and limit, which would send every partition's top rows to a single task.
    """
    bucket = floor(8 * log2("count"))
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return word_counts.filter(bucket > cutoff).toArrow()


def _tokenize_docs(
    docs: pa.RecordBatch, n_classes: int
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Tokenize a batch of documents.

    Returns the word count per text, the dictionary-encoded words, the symbol of each distinct word, and the
    symbol sequence with an end token after each text.
    """
    words = TokenizedTexts.split(pc.ascii_lower(docs["text"]))
    encoded = words.strings().dictionary_encode()
    symbols = hash_words_to_symbols(TokenizedTexts.split(encoded.dictionary), n_classes)
    sequence = np.insert(
        symbols[encoded.indices.to_numpy()], np.cumsum(words.counts), END_SYMBOL
    )
    return words.counts, encoded, symbols, sequence


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches, _BLOCK_BYTES):
        _, words, symbols, sequence = _tokenize_docs(docs, n_classes)
        word_counts = to_struct_array(
            word=words.dictionary,
            symbol=symbols.astype(np.int32),
            count=np.bincount(words.indices),
        )
        word_list = to_lists(word_counts, np.array([len(word_counts)]))
        yield pa.record_batch(
            {"symbols": [sequence.astype("<u2").tobytes()], "words": word_list}
        )


def _initialize_hmm(n_words: np.ndarray, config: TrainingConfig) -> HiddenMarkovModel:
    """Build the initial HMM with a self-transition bias and random emission weights to break symmetry between states."""
    n_states = config.n_states + 1
    transitions = np.ones((n_states, n_states)) + 20 * n_states * np.diag(
        np.arange(n_states) != END_SYMBOL
    )
    weights = np.random.default_rng(config.seed).lognormal(
        size=(len(n_words), n_states)
    )
    proportions = weights / weights[:, 1:].sum(axis=1, keepdims=True)
    return HiddenMarkovModel(transitions, n_words[:, None] * proportions).normalized(
        config.smoothing
    )


def _aggregate_expected_counts(
    blocks: DataFrame, hmm: HiddenMarkovModel
) -> tuple[HiddenMarkovModel, float]:
    """Run the E-step on each partition and return the summed expected counts and log10 likelihood.

    Partial results are shuffled as the rows of one matrix: transitions, then emissions, then the likelihood.
    """
    spark = blocks.sparkSession
    n_states = len(hmm.transitions)
    hmm_broadcast = spark.sparkContext.broadcast(vars(hmm))
    columns = [f"state_{state}" for state in range(n_states)]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_hmm = HiddenMarkovModel(**hmm_broadcast.value)
        stats = np.zeros((n_states + len(local_hmm.emissions) + 1, n_states))
        counts = HiddenMarkovModel(stats[:n_states], stats[n_states:-1])
        for block in (block for batch in batches for block in batch["symbols"]):
            stats[-1] += local_hmm.add_expected_counts(
                np.frombuffer(block.as_buffer(), "<u2"), counts
            )
        nonzero_rows = np.flatnonzero(stats.any(axis=1))
        yield pa.record_batch(
            {
                "line": nonzero_rows,
                **dict(zip(columns, np.ascontiguousarray(stats[nonzero_rows].T))),
            }
        )

    schema = ", ".join(["line long", *(f"{column} double" for column in columns)])
    with single_row_batches(spark):
        partial_counts = blocks.select("symbols").mapInArrow(
            compute_partition_counts, schema
        )
        total_counts = stored(
            partial_counts.groupBy("line").agg(
                *(F.sum(column).alias(column) for column in columns)
            )
        )
    totals = total_counts.toArrow()
    stats = np.zeros((n_states + len(hmm.emissions) + 1, n_states))
    stats[totals["line"].to_numpy()] = np.column_stack(
        [totals[column].to_numpy() for column in columns]
    )
    hmm_broadcast.destroy()
    release(total_counts)
    return HiddenMarkovModel(
        np.maximum(stats[:n_states], 0), stats[n_states:-1]
    ), float(stats[-1, 0])


def _score_blocks(
    batches: Iterator[pa.RecordBatch],
    known: Broadcast[tuple[dict, np.ndarray, pa.Table]],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores per text. Words missing from the broadcast counts are returned in ``rare`` for a later join."""
    hmm_params, class_sizes, top_words = known.value
    hmm = HiddenMarkovModel(**hmm_params)
    log_sizes = np.log10(class_sizes)
    top_counts = np.append(top_words["count"].to_numpy(), 0)
    for docs in iter_text_chunks(batches, _BLOCK_BYTES):
        n_words, words, _, sequence = _tokenize_docs(docs, len(class_sizes) - 1)
        top_indices = (
            pc.index_in(words.dictionary, top_words["word"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        counts = top_counts[top_indices][words.indices.to_numpy()]
        doc_indices = element_row_indices(n_words)
        n_rare = np.bincount(doc_indices[counts == 0], minlength=len(docs))
        log_classes = hmm.log10_chances(sequence) - log_sizes[sequence]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": n_words,
                "n_known": n_words - n_rare,
                "log_counts": np.bincount(
                    doc_indices, np.log10(counts + 1), len(docs)
                ).astype(np.float64),
                "log_classes": np.add.reduceat(
                    log_classes, lengths_to_offsets(n_words + 1)[:-1]
                ),
                "rare": to_lists(words.filter(counts == 0).dictionary_decode(), n_rare),
            }
        )
