"""Read and write canonical name lists as UTF-8 text, one name per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from applytics.schemas import NAME_KINDS
from applytics.sources.files import FileSystem


def write_name_lists(lines: DataFrame, folder: str) -> None:
    """Write ``kind`` and ``line`` rows as one list per kind, at ``<folder>/<kind>.txt``."""
    for kind, path in get_name_list_paths(folder).items():
        lines.filter(col("kind") == kind).select("line").write.text(path)


def read_name_lists(
    spark: SparkSession, source: str | Mapping[str, str | None]
) -> DataFrame:
    """Read ``kind`` and ``line`` rows from a folder or a kind-to-path mapping. Missing lists are treated as empty."""
    lines = spark.sql("SELECT '' AS kind, '' AS line LIMIT 0")
    for kind, path in (
        get_name_list_paths(source) if isinstance(source, str) else source
    ).items():
        if path and FileSystem(spark, path).exists(path):
            lines = lines.union(
                spark.read.text(path, lineSep="\n").select(lit(kind), "value")
            )
    return lines


def get_name_list_paths(folder: str) -> dict[str, str]:
    return {kind: f"{folder}/{kind}.txt" for kind in NAME_KINDS}
