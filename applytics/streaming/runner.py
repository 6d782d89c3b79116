"""Write streams to a store with exactly-once semantics, and replay stored tables as streams."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from applytics.schemas import TABLE_SCHEMAS
from applytics.session import BATCH_BYTES_CONF, changed_settings, get_size_limit
from applytics.sources.files import FileSystem
from applytics.sources.scratch import scratch_scope, stored_bytes
from applytics.sources.store import Change, Replace, Store
from applytics.sources.tables import fingerprint, read_table, repartition_for_parsing

log = logging.getLogger(__name__)

MIN_DELIVERIES = 3

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each task writes to a few delivery partitions concurrently. With a single writer, it would have to sort its rows first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing_dir)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start(
    stream: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[DataFrame], Sequence[Change]],
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that commits the changes returned by ``process_batch`` for each micro-batch.

    The batch id is recorded in the same commit, so a batch that Spark replays after a restart is skipped. By default
    the query processes the available input and stops; with ``every``, such as ``"1 minute"``, it keeps running.
    On a cluster, state is kept in RocksDB instead of on the executor heap unless the session sets a state store provider.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        writer_id = f"{query_name} {batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if store.has_reached(writer_id, batch_id):
            log.info("batch %d of %s is already in the store", batch_id, query_name)
            # Force evaluation: Spark only saves its own state for this batch if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            if changes := process_batch(batch):
                store.commit(*changes, progress={writer_id: batch_id})

    spark = store.spark
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    keep_provider = spark.sparkContext.master.startswith("local") or spark.conf.get(
        STATE_STORE_PROVIDER_KEY, None
    )
    with changed_settings(
        spark, {} if keep_provider else {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER}
    ):
        return writer.start(
            checkpointLocation=f"{store.path}/_checkpoints/{query_name}"
        )


def replay(
    data_dir: str,
    table: str,
    order_column: str,
    store: Store,
    job: Callable[..., StreamingQuery],
) -> None:
    """Backfill a streaming job by replaying a stored table.

    The table is split by ascending ``order_column`` into deliveries of at most roughly ``spark.applytics.batchBytes``,
    and the job processes each before the next one lands. An interrupted replay resumes where it stopped. If the table
    has changed since the last replay, rows that have not landed yet (keyed on the first column) are sent as late data.
    """
    spark = store.spark
    staging_table = f"replay_{table}"
    landing_dir = f"{store.path}/landing/{table}"
    fs = FileSystem(spark, landing_dir)
    fs.make_folder(landing_dir)
    landing_stream = read_landing_stream(spark, landing_dir, table)
    source_df = read_table(spark, data_dir, table)
    n_deliveries = max(
        MIN_DELIVERIES,
        -(-stored_bytes(source_df) // get_size_limit(spark, BATCH_BYTES_CONF)),
    )

    def drain() -> None:
        # Call twice: the first call may return after a trigger that listed the directory before the delivery landed.
        query.processAllAvailable()
        query.processAllAvailable()

    def deliver_staged() -> None:
        for _, partition_path in store.partitions(staging_table):
            if fs.exists(partition_path):
                fs.move(partition_path, f"{landing_dir}/{uuid.uuid4().hex}")
                drain()

    query = job(landing_stream, store, every="0 seconds")
    try:
        if staging_table in store:
            drain()
            deliver_staged()
            landed_df = spark.read.schema(source_df.schema).parquet(
                landing_dir, recursiveFileLookup=True
            )
            source_df = source_df.join(
                landed_df.select(source_df.columns[0]),
                source_df.columns[0],
                "left_anti",
            )
        if not store.has_reached(
            progress_key := f"replay of {fingerprint(spark, data_dir, table)}", 0
        ):
            staging_change = Replace(
                staging_table,
                _assign_deliveries(source_df, order_column, n_deliveries),
                partition_by="delivery",
            )
            with changed_settings(spark, _CONCURRENT_WRITER_CONF):
                store.commit(staging_change, progress={progress_key: n_deliveries})
            deliver_staged()
    finally:
        query.stop()


def _assign_deliveries(
    df: DataFrame, order_column: str, n_deliveries: int
) -> DataFrame:
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    boundaries = df.agg(
        percentile_approx(order_column, quantiles, 30 * n_deliveries)
    ).first()[0] or [0]
    return repartition_for_parsing(df).withColumn(
        "delivery",
        size(F.filter(lit(boundaries), lambda boundary: boundary < col(order_column))),
    )
