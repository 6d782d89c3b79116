"""Per-key version tracking in Spark's state store.

The state is a streaming aggregation with one small row per key: its earliest or latest version so far. Spark partially
aggregates before the shuffle, so a hot key costs one row per task. The full rows bypass the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline_outer,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from applytics.session import SMALL_SCAN_PARTITION_BYTES, small_scan_partitions
from applytics.sources.scratch import materialize
from applytics.sources.store import Change, Store
from applytics.streaming.runner import start


def track_earliest_versions(
    stream: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Emit the key and version when a micro-batch contains a new minimum version for a key. Duplicates are ignored."""
    return _track_version_updates(
        stream, key_columns, version_columns, F.min, unix_micros(current_timestamp())
    )


def track_latest_versions(
    stream: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`track_earliest_versions`, but for the maximum version."""
    return _track_version_updates(
        stream, key_columns, version_columns, F.max, -unix_micros(current_timestamp())
    )


def shuffle_for_reuse(stream: DataFrame, *spread_by: str) -> DataFrame:
    """Add a shuffle so that the state aggregation and the batch function share expensive rows through exchange reuse.

    Spark only reuses an exchange if both branches read identical data. Packing the rows into an array prevents
    column pruning and predicate pushdown.
    """
    packed = stream.select(
        F.hash(*spread_by).alias("lot"), array(struct("*")).alias("row")
    )
    return packed.repartition("lot").select(inline_outer("row"))


def start_with_state_updates(
    stream: DataFrame,
    state_updates: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[DataFrame, DataFrame], Sequence[Change]],
    every: str | None = None,
) -> StreamingQuery:
    """Like ``runner.start``, but pass ``process_batch`` each batch's rows and ``state_updates``, both materialized."""

    def split_and_process(batch: DataFrame) -> Sequence[Change]:
        # Small row groups and scan partitions keep the number of rows per task constant, regardless of batch size.
        combined = materialize(
            batch,
            session=store.spark,
            **{"parquet.block.size": str(SMALL_SCAN_PARTITION_BYTES)},
        )
        rows = combined.filter("NOT is_news").select(*stream.columns)
        with small_scan_partitions(store.spark):
            return process_batch(
                rows, combined.filter("is_news").select(*state_updates.columns)
            )

    tagged_rows = stream.withColumn("is_news", lit(False))
    tagged_updates = state_updates.withColumn("is_news", lit(True))
    return start(
        tagged_rows.unionByName(tagged_updates, allowMissingColumns=True),
        store,
        query_name,
        split_and_process,
        every,
    )


def _track_version_updates(
    stream: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
    agg_func: Callable[[Column], Column],
    batch_marker: Column,
) -> DataFrame:
    """Emit the keys whose version, as selected by ``agg_func``, changed in the current micro-batch.

    ``current_timestamp`` is fixed per micro-batch, even on replay. Version ties go to the earlier batch.
    """
    tagged = stream.withColumn("batch_mark", batch_marker)
    version_state = tagged.groupBy(*key_columns).agg(
        agg_func(struct(*version_columns, "batch_mark")).alias("best")
    )
    return (
        version_state.filter(col("best.batch_mark") == batch_marker)
        .select(*key_columns, "best.*")
        .drop("batch_mark")
    )
