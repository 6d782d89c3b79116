"""Read input tables with their declared schemas.

A table resolves to the dataset of that name if ``data_dir`` is a store containing it, and otherwise to
``<data_dir>/<name>.parquet``. This lets every report also run on the output of the load jobs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from applytics.schemas import APPLICANTS_SCHEMA, TABLE_SCHEMAS
from applytics.sources.files import FileSystem
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import is_broadcastable
from applytics.sources.store import Store, empty_dataframe


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the files and folders that make up a table."""
    store = Store(spark, str(data_dir))
    return store.paths(name) if name in store else [f"{store.path}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        *table_paths(spark, data_dir, name)
    )


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a hash that changes whenever any of the tables changes."""
    paths = [path for name in names for path in table_paths(spark, data_dir, name)]
    return hashlib.sha256(
        repr(
            [(path, FileSystem(spark, path).fingerprint(path)) for path in paths]
        ).encode()
    ).hexdigest()


def has_table(spark: SparkSession, data_dir: str | None, name: str) -> bool:
    return bool(data_dir) and all(
        FileSystem(spark, path).exists(path)
        for path in table_paths(spark, data_dir, name)[:1]
    )


def read_optional_table(
    spark: SparkSession, data_dir: str | None, name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if ``data_dir`` is unset or does not contain it."""
    return (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else empty_dataframe(spark, TABLE_SCHEMAS[name])
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or uploaded files, repartitioning it for parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition documents by their first column if the scan would leave at least half the cores idle.

    Markup and JSON compress so well that a few input splits can take minutes to parse.
    A scan that already has enough partitions is returned unchanged.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if 2 * documents.rdd.getNumPartitions() > cores:
        return documents
    return documents.repartition(cores, documents.columns[0])


def applicants(store: Store, for_small_batches: bool = False) -> KeyedTable:
    """Return the store's ``applicants`` table of posts, creating an empty one if it does not exist.

    With ``for_small_batches``, a shallow clone of an input is partitioned first, unless its ids are broadcastable.
    """
    store.create("applicants", APPLICANTS_SCHEMA)
    posts = KeyedTable(store, "applicants")
    if (
        for_small_batches
        and not posts.is_partitioned
        and not is_broadcastable(posts.read().select("p_id"))
    ):
        store.commit(posts.partitioning())
    return posts


def open_applicants_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    """Open the store at ``out_dir``. ``applicants`` starts as a shallow clone of the input, which is never modified."""
    store = Store(spark, out_dir)
    store.create(
        "applicants", APPLICANTS_SCHEMA, table_paths(spark, data_dir, "applicants")
    )
    return store
