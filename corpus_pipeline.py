"""Convert raw documents to training tokens: drop toxic texts, near duplicates and benchmark-contaminated
documents, redact PII, and tokenize the rest.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage takes the session, the previous stage's output, and the directory of the input tables.
All but the last preserve their input columns, whatever their names. Null and empty texts pass through
them unchanged, long texts are not truncated, and empty input produces empty output. Nulls in other columns
are preserved. Duplicate rows are treated identically, except that near-duplicate removal keeps only one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from applytics.llm.corpus import read_table, resolve_tokenizer_path
from applytics.llm.decontamination import drop_contaminated
from applytics.llm.jaccard import drop_near_duplicates
from applytics.llm.pii import HIGH_RECALL_ENTITY_TYPES, RedactionPolicy, redact
from applytics.llm.queries import PIECE_MODEL, is_held_out
from applytics.llm.segmentation import sample_segmentations
from applytics.llm.toxicity import drop_toxic, train_toxicity
from applytics.session import get_session
from applytics.sources.scratch import scratch_scope
from applytics.sources.store import Replace, Store
from applytics.sources.tables import fingerprint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents, excluding the held-out set.

    A score equal to the threshold is dropped. Null text is scored as empty text, and duplicate rows get the same score.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of documents with 80% Jaccard similarity on five-word shingles.

    The threshold is inclusive. Null ids sort last, duplicate rows are reduced to one, and all rows without words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or lightly edited benchmark passage.

    The edit limit is inclusive. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, and recompute the character count of modified texts.

    No rows are dropped and null text stays null. When matches overlap, the earliest and longest sets the placeholder.
    """
    return redact(
        docs,
        RedactionPolicy(kinds=HIGH_RECALL_ENTITY_TYPES),
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each text, and check that they decode to the original.

    A null or empty text has one empty encoding, duplicate rows get the same encodings, and other columns are dropped.
    """
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table. Each writes a Parquet dataset named after it, which the next reads.

    ``out_dir`` is the store path and defaults to a new store in the shared directory. When rerun with the same store,
    the pipeline resumes after the last completed stage, unless an input table has changed.
    """
    store = Store(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_hash = int(
        fingerprint(spark, sf_dir, "documents", "labels", "benchmark")[:15], 16
    )
    for name, stage in STAGES:
        if store.progress_of(name) != input_hash:
            with scratch_scope():
                store.commit(
                    Replace(name, stage(spark, docs, sf_dir)),
                    progress={name: input_hash},
                )
        docs = store.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it for training."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument(
        "out_dir", help="the store that gets one Parquet table per stage"
    )
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
