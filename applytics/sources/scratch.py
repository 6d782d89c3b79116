"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from applytics.sources.files import FileSystem, TemporaryFolder

_FIELD_BYTES = 8

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, where that is unset, one inside the SQL warehouse.

    On a cluster, a warehouse on the local disk is refused: every machine would have its own.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"{warehouse} is local to one machine; set spark.checkpoint.dir to a folder that all share"
        )
    return f"{warehouse}/applytics-scratch"


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique, timestamped path under ``parent``, which defaults to the scratch root."""
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{parent or get_scratch_root(spark)}/{prefix}-{timestamp}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a scratch folder that is deleted when the enclosing :func:`scratch_scope` or the application ends."""
    parent = get_scratch_root(spark)
    folder = FileSystem(spark, parent).temporary_folder(parent)
    _add_to_scope(folder)
    return folder


def materialize(
    rows: DataFrame, *, session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet with the given ``options``, and read them back.

    Like a checkpoint, this truncates the lineage. Unlike one, it allows column pruning in later scans
    and gives the optimizer the actual size. The result is bound to ``session``, by default that of ``rows``.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**options).parquet(f"{folder.path}/rows")
    df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[df] = folder
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the decoded size of a plain scan, filtered or projected, is within the broadcast threshold.

    File size rules out large tables without running a job. Small files can still hold any amount
    of highly compressible data, so their rows are measured.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if stored_bytes(df) > threshold:
        return False
    if df not in _measured_bytes:
        row_size_expr = " + ".join(map(_decoded_size_expr, df.schema))
        [(_measured_bytes[df],)] = (
            df.coalesce(1).selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()
        )
    return _measured_bytes[df] <= threshold


def stored_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files underlying a plain scan."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether ``rows`` only selects and filters stored columns, which makes it cheap to recompute."""
    plan = rows._jdf.queryExecution().analyzed()
    columns = plan.outputSet()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and columns.subsetOf(plan.outputSet())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, so long runs do not accumulate scratch data.

    Yields a function that retains a table by moving it to the enclosing scope.
    """
    owned_folders: list[TemporaryFolder] = []
    retained_folders: list[TemporaryFolder] = []

    def retain(df: DataFrame) -> DataFrame:
        if _materialized_folders.get(df) in owned_folders:
            owned_folders.remove(_materialized_folders[df])
            retained_folders.append(_materialized_folders[df])
        return df

    token = _scope_folders.set(owned_folders)
    try:
        yield retain
    finally:
        _scope_folders.reset(token)
        for folder in retained_folders:
            _add_to_scope(folder)
        for folder in owned_folders:
            folder.remove()


def _add_to_scope(folder: TemporaryFolder) -> None:
    if (owned_folders := _scope_folders.get()) is not None:
        owned_folders.append(folder)


def _decoded_size_expr(field: StructField) -> str:
    column = f"`{field.name.replace('`', '``')}`"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_FIELD_BYTES}L + coalesce(octet_length({column}), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return f"{_FIELD_BYTES}L + {_FIELD_BYTES}L * coalesce(octet_length(CAST({column} AS STRING)), 0)"
    return f"{_FIELD_BYTES}L"
