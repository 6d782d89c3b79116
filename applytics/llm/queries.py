"""Report queries, one per operator, each run over a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from applytics.llm.corpus import read_table, resolve_tokenizer_path
from applytics.llm.decontamination import build_contamination_report
from applytics.llm.jaccard import cluster_near_duplicates
from applytics.llm.language_model import score_texts, train_language_model
from applytics.llm.lexical import rank_documents, write_index
from applytics.llm.licenses import scan_licenses
from applytics.llm.neighbours import build_graph, search
from applytics.llm.pii import ENTITY_TYPES, sanitize
from applytics.llm.segmentation import sample_segmentations
from applytics.llm.sharding import assign_shards, link_exact_duplicates
from applytics.llm.substrings import deduplicate_substrings
from applytics.llm.token_files import read_tokens, write_tokens
from applytics.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from applytics.sources.scratch import new_folder_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity, excluding self, for every 50th id in ``embeddings``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of license names and the license notices detected in each document.

    The ``base`` columns cover name matches such as "MIT License". ``labels`` adds the templates contained in a block,
    and ``score`` is their maximum containment, or 1 if a license is named and 0 if the document has no labels.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        when(size("places") > 0, 1.0)
        .otherwise(zeroifnull(array_max("matches.containment")))
        .alias("score"),
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with scores and a round-trip decoding check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts by entity type, the redacted spans and the sanitized text for each document.

    ``base_sha256`` hashes only the regex-matched spans; ``spans`` also includes terms that could re-identify them.
    """
    sanitized = sanitize(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitized.select(
        "doc_id",
        *(
            size(filter_spans(kind.name)).cast("long").alias(f"n_{kind.name}")
            for kind in ENTITY_TYPES
        ),
        sha2(
            format_spans(filter_spans(*(kind.name for kind in ENTITY_TYPES))), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a ``benchmark`` passage, and which item it matches best."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; report counts and a hash of each remaining text."""
    deduplicated = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        size("repeats").alias("n_repeats"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third of the ids."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as encoded token ids, then read back each one's start offset, token count and checksum."""
    path = out_dir or new_folder_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=2
    )
    documents = read_tokens(spark, path, packed=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size, co-locating exact duplicates.

    ``law`` names the balancing criterion. ``grown_shard`` is always null: assignments depend on the whole corpus,
    so a document's shard is not guaranteed once another shard is added.
    """
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(
        docs, link_exact_duplicates(docs), n_shards=8, balance="bytes"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all documents and return the top ten by BM25 score for each ``benchmark`` item."""
    index = write_index(
        read_table(spark, data_dir, "documents"),
        out_dir or new_folder_path(spark, "lexical-index"),
    )
    return rank_documents(index, read_table(spark, data_dir, "benchmark"), k=10).drop(
        "bound"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the ``held_out`` seventh of the ids.

    ``train_tokens`` is the number of training tokens, and ``base_score`` is the unigram baseline score.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(n_folds=7, fold=2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_words + model.n_texts).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def is_held_out(n_folds: int = 3, fold: int = 1) -> Column:
    """Return whether ``doc_id`` hashes into the evaluation fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
