"""Spark session setup and library configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.applytics.batchBytes"
BROADCAST_NAMES_CONF = "spark.applytics.broadcastNames"
INLINE_RULES_CONF = "spark.applytics.inlineRules"
JSON_SPLIT_BYTES_CONF = "spark.applytics.jsonSplitBytes"
LOCAL_CLAIMS_CONF = "spark.applytics.localClaims"

# A Parquet split of this size can still decompress to hundreds of megabytes of rows.
SMALL_SCAN_PARTITION_BYTES = 8 << 20

_DEFAULT_LIMITS = {
    BATCH_BYTES_CONF: 64 << 30,
    BROADCAST_NAMES_CONF: 20_000,
    INLINE_RULES_CONF: 50,
    JSON_SPLIT_BYTES_CONF: 8 << 20,
    LOCAL_CLAIMS_CONF: 100_000,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force every stream to recompile its generated code and look up classes remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # One micro-batch or pass generates more classes than the default cache holds, so the next would get no cache hits.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one. Master and sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("applytics").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Return the configured or default size threshold up to which work is processed as a single unit."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster on work that is expensive relative to its input size."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    # Under dynamic allocation, the currently allocated cores may be a small fraction of those available.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for jobs run inside the block, and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the scan partition size inside the block, for jobs whose tasks sort or buffer their input rows."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SMALL_SCAN_PARTITION_BYTES)
    sizes = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": min(spark._jconf.filesOpenCostInBytes(), split_bytes // 32),
    }
    return changed_settings(
        spark, {f"spark.sql.files.{name}": str(size) for name, size in sizes.items()}
    )
