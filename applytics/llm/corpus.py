"""Helpers for reading a corpus, building row keys and materializing intermediate results."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from applytics.session import changed_settings
from applytics.sources.scratch import is_broadcastable, materialize

# By default, Spark keeps shuffle files until garbage collection finds them unreferenced.
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BITMAP_WORDS = 1 << 20

# Rows can be large, so use small row groups to bound writer and reader memory.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with internal columns. Null texts become empty."""
    return docs_df.select(_doc_id().alias("doc_id"), _text().alias("text"))


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct(_doc_id().alias("doc_id"), xxhash64(_text()).alias("text_hash"))


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with changed_settings(df.sparkSession, _EAGER_SHUFFLE_CLEANUP_CONF):
        return materialize(df, **PARQUET_OPTIONS, **options)


def single_row_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the Parquet reader and Arrow batch sizes to one row, for tables with multi-megabyte rows."""
    conf_keys = (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    )
    return changed_settings(spark, dict.fromkeys(conf_keys, "1"))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table's measured size allows it, otherwise a sort-merge join."""
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the first column of ``keys_df`` and rows whose key is not.

    Uses a fixed-size Bloom filter, so only the possible matches need to be shuffled to join a large key table.
    """

    def word_index(value: Column | str) -> Column:
        return pmod(shiftright(xxhash64(value), 6), _BITMAP_WORDS)

    def bit_mask(value: Column | str) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(xxhash64(value), 64).cast("int")
        )

    key_name = keys_df.columns[0]
    bitmap_df = stored(
        keys_df.groupBy(word_index(key_name).alias("word")).agg(
            bit_or(bit_mask(key_name)).alias("bits")
        )
    )
    probes_df = df.select(
        struct("*").alias("row"),
        word_index(key).alias("word"),
        bit_mask(key).alias("bit"),
    )
    joined_df = probes_df.join(broadcast(bitmap_df), "word", "left")
    is_set = expr("zeroifnull(bits) & bit != 0")
    return joined_df.filter(is_set).select("row.*"), joined_df.filter(~is_set).select(
        "row.*"
    )


def exclude_rows(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows whose :func:`row_key` is in the ``row_key`` column of ``keys_df``, preserving all columns."""
    excluded_df = stored(keys_df.select("row_key").distinct())
    if is_broadcastable(excluded_df):
        return docs_df.join(
            broadcast(excluded_df), row_key() == excluded_df["row_key"], "left_anti"
        )
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, row_key(), excluded_df)
    return unmatched_df.union(
        candidates_df.join(
            excluded_df.hint("merge"), row_key() == excluded_df["row_key"], "left_anti"
        )
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
