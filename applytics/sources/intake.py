"""Incremental ingestion from a folder of JSON list files that may be appended to or edited."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64
from pyspark.sql.types import StructType

from applytics.operators import running, uploads
from applytics.operators.joins import lookup
from applytics.sources.folders import Folder
from applytics.sources.json_lists import file_items, numbered_files
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Store, empty_dataframe

_FILE_STATE_KEY = ["file_id", "size", "modified_ns"]
_CONTENT_KEY = ["file_id", "digest"]


@dataclass(frozen=True)
class IngestionTracker:
    """Tracks what the job ``name`` has ingested from a folder, using two datasets in the store.

    ``<name>_files`` logs every file version that was read, valid or not, and ``<name>_items`` logs the file,
    position and digest of every ingested item. Each file log entry has a 1-based ``version``, the number of items
    ingested from it (``n_new``), and the number of previously ingested items it no longer contains (``n_withdrawn``).
    """

    folder: Folder
    store: Store
    name: str

    def changed_files(self) -> DataFrame:
        """Return files that are new or whose size or modification time is not logged. No other file is opened."""
        files = numbered_files(self.store.spark, self.folder)
        file_log_name = f"{self.name}_files"
        if file_log_name not in self.store:
            return files
        return materialize(
            files.join(self.store.read(file_log_name), _FILE_STATE_KEY, "left_anti")
        )

    def take(
        self, files: DataFrame, prepare: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[Append]]:
        """Return the items not yet ingested from ``files``, and the log appends to commit with the job's output.

        ``prepare`` may derive columns from an item's members before ``uploads.with_lines`` drops them.
        If n items with the same content were already ingested from a file, its first n occurrences are skipped,
        regardless of position or indentation. An edited item or an additional duplicate therefore counts as new.
        """
        items_with_lines = uploads.with_lines(prepare(file_items(self.folder, files)))
        items = materialize(
            items_with_lines.withColumn(
                "digest", xxhash64("shape", coalesce("line", "content"))
            )
        )
        history = self._history(files)
        seen_positions = self._old_places(history, items)
        new_items = items.join(seen_positions, ["file_id", "row_no"], "left_anti")
        file_log = _with_change_counts(
            files.drop("path").join(uploads.file_summaries(items), "file_id"),
            history,
            seen_positions,
        )
        item_log = new_items.select("file_id", "row_no", "digest")
        return new_items, [
            Append(f"{self.name}_files", file_log),
            Append(f"{self.name}_items", item_log),
        ]

    def _history(self, files: DataFrame) -> DataFrame:
        """Return the version count and ingested item count for each of ``files`` that was read before."""
        if (file_log_name := f"{self.name}_files") not in self.store:
            return empty_dataframe(
                self.store.spark,
                StructType.fromDDL("file_id long, n_versions long, n_given long"),
            )
        versions_by_file = (
            self.store.read(file_log_name)
            .join(files, "file_id", "left_semi")
            .groupBy("file_id")
        )
        return materialize(
            versions_by_file.agg(
                count("*").alias("n_versions"), F.sum("n_new").alias("n_given")
            )
        )

    def _old_places(self, history: DataFrame, items: DataFrame) -> DataFrame:
        positions = items.select("file_id", "row_no", "digest")
        if history.isEmpty():
            return positions.limit(0)
        ingested_items = self.store.read(f"{self.name}_items").join(
            history, "file_id", "left_semi"
        )
        counts = materialize(
            ingested_items.groupBy(*_CONTENT_KEY).agg(count("*").alias("n_taken"))
        )
        matched = lookup(
            positions, counts, _CONTENT_KEY, spread_by="row_no", how="inner"
        )
        numbered = running.with_running_aggregates(
            matched, _CONTENT_KEY, ["row_no"], n_before=running.total(lit(1))
        )
        return materialize(
            numbered.filter("n_before < n_taken").select("file_id", "row_no")
        )


def _with_change_counts(
    file_log: DataFrame, history: DataFrame, seen_positions: DataFrame
) -> DataFrame:
    unchanged_counts = seen_positions.groupBy("file_id").agg(
        count_if(col("row_no") > 0).alias("n_kept")
    )
    joined = file_log.join(history, "file_id", "left").join(
        unchanged_counts, "file_id", "left"
    )
    return joined.selectExpr(
        *file_log.columns,
        "zeroifnull(n_versions) + 1 AS version",
        "n_items - zeroifnull(n_kept) AS n_new",
        "zeroifnull(n_given) - zeroifnull(n_kept) AS n_withdrawn",
    )
