"""A versioned job output folder with atomic commits across datasets.

Spark writes every change to a new folder, ``<store>/<dataset>/write=<version>-<random>/``. A small commit
file, ``<store>/_commits/<version>.json``, then lists the folders that make up each dataset. Readers
use the latest commit file, so they never see a partial load, and an interrupted job leaves the previous
state intact. Files are never overwritten or deleted.
"""

from __future__ import annotations

import bisect
import json
import logging
import posixpath
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from contextvars import copy_context
from dataclasses import KW_ONLY, dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from applytics.session import small_scan_partitions
from applytics.sources.files import FileSystem
from applytics.sources.scratch import new_folder_path

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the store after this one opened it."""


@dataclass(frozen=True)
class Change:
    """Rows to write to a dataset as ``parquet``, ``json`` (JSON Lines) or ``text``, optionally partitioned
    by the ``partition_by`` column."""

    dataset: str
    rows: DataFrame
    format: str = "parquet"
    _: KW_ONLY
    partition_by: str | None = None


@dataclass(frozen=True)
class Append(Change):
    """Append the rows, matching columns by name."""


@dataclass(frozen=True, kw_only=True)
class Replace(Change):
    """Overwrite the whole dataset, or only the given ``partitions``."""

    partitions: Collection[int] | None = None


class Store:
    """A snapshot of the datasets under ``path`` at construction time, plus this instance's own commits.

    If no path is given, a new store is created under the scratch root.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        location = path or new_folder_path(spark, "output")
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.path = self._files.absolute(location)
        self.version = self._newest_version()
        self._state: dict[str, dict] = {"datasets": {}, "progress": {}, "views": {}}
        if self.version:
            self._state |= json.loads(
                self._files.read_text(self._commit_file(self.version))
            )

    def __contains__(self, dataset: str) -> bool:
        return dataset in self._state["datasets"]

    def paths(self, dataset: str) -> list[str]:
        """Return the folders that make up a dataset, so other tools can read it."""
        return list(self._state["datasets"][dataset]["paths"])

    def partitions(self, dataset: str) -> list[tuple[int, str]]:
        """Return the (partition value, path) pairs of an integer-partitioned dataset, in ascending order."""
        return sorted(
            (int(path.rpartition("=")[2]), path) for path in self.paths(dataset)
        )

    def layout(self, dataset: str) -> dict[str, str | None]:
        """Return the ``format`` and ``partition_by`` that a dataset was written with."""
        return {
            key: self._state["datasets"][dataset].get(key)
            for key in ("format", "partition_by")
        }

    def read(self, dataset: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a whole dataset, or only the given ``paths``."""
        metadata = self._state["datasets"][dataset]
        schema = StructType.fromJson(metadata["schema"])
        paths = metadata["paths"] if paths is None else list(paths)
        if not paths:
            return empty_dataframe(self.spark, schema)
        if not metadata.get("partition_by"):
            return self.spark.read.load(paths, metadata["format"], schema)
        return self.spark.read.load(
            paths, metadata["format"], schema, basePath=f"{self.path}/{dataset}"
        ).drop("write")

    def progress_of(self, writer: str) -> int | None:
        """Return the writer's last committed progress value, or None if there is none."""
        return self._state["progress"].get(writer)

    def has_reached(self, writer: str, step: int) -> bool:
        """Check whether the writer has committed this step or a later one."""
        return self._state["progress"].get(writer, step - 1) >= step

    def create(
        self, dataset: str, schema: StructType | str, paths: Sequence[str] = ()
    ) -> None:
        """Create a Parquet dataset if it does not exist, either empty or as a shallow clone of ``paths``."""
        if dataset not in self:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            source_paths = [
                FileSystem(self.spark, path).absolute(path) for path in paths
            ]
            self._publish(
                datasets={
                    dataset: {
                        "format": "parquet",
                        "schema": schema.jsonValue(),
                        "paths": source_paths,
                    }
                }
            )

    def drop(self, dataset: str) -> None:
        """Drop a dataset if it exists. Its files are retained for readers of earlier versions."""
        if dataset in self:
            self._publish(datasets={dataset: None})

    def create_view(self, name: str, dataset: str, columns: Sequence[str]) -> None:
        """Create a SQL view over columns of a dataset. The temp view is refreshed by this instance's commits."""
        if self._state["views"].get(name) != (
            view := {"dataset": dataset, "columns": list(columns)}
        ):
            self._publish(views={name: view})
        self._refresh_views([dataset])

    def register_views(self) -> None:
        """Register every view, and every dataset under its own name, as a temp view in this session."""
        for dataset in self._state["datasets"]:
            self.read(dataset).createOrReplaceTempView(dataset)
        self._refresh_views(self._state["datasets"])

    def commit(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> dict[str, list[str]]:
        """Write the changes in parallel, publish them atomically, and return the new paths of each dataset.

        ``progress`` is recorded in the same commit, so a restarted writer can tell which steps are complete.
        """
        if len({change.dataset for change in changes}) < len(changes):
            raise ValueError("a commit takes one change per dataset")
        # In a partitioned write, each task sorts all its rows before writing them.
        requires_sort = any(change.partition_by for change in changes)
        with (
            small_scan_partitions(self.spark) if requires_sort else nullcontext()
        ), ThreadPoolExecutor() as pool:
            wrap_target = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(copy_context().run, wrap_target(self._write), change)
                for change in changes
            ]
        results = {
            change.dataset: future.result() for change, future in zip(changes, futures)
        }
        self._publish(
            datasets={name: metadata for name, (metadata, _) in results.items()},
            progress=progress or {},
        )
        return {name: paths for name, (_, paths) in results.items()}

    def _write(self, change: Change) -> tuple[dict, list[str]]:
        """Write a change and return the dataset's updated metadata and the new paths."""
        name = change.dataset
        df = change.rows
        partition_column = change.partition_by
        retained_paths = []
        replaced_partitions = change.partitions if isinstance(change, Replace) else ()
        if name in self and replaced_partitions is not None:
            replaced_folders = {
                f"{partition_column}={value}" for value in replaced_partitions
            }
            retained_paths = [
                path
                for path in self.paths(name)
                if posixpath.basename(path) not in replaced_folders
            ]
            if retained_paths and self.layout(name) != {
                "format": change.format,
                "partition_by": partition_column,
            }:
                raise ValueError(f"{name} is stored with {self.layout(name)}")
            df = self.read(name, paths=[]).unionByName(df, allowMissingColumns=True)
        folder = (
            f"{self.path}/{name}/write={self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        df.write.save(
            folder, change.format, partitionBy=partition_column, ignoreNullFields=False
        )
        new_paths = self._files.subfolders(folder) if partition_column else [folder]
        metadata = {
            "format": change.format,
            "partition_by": partition_column,
            "schema": df.schema.jsonValue(),
        }
        return metadata | {"paths": retained_paths + new_paths}, new_paths

    def _publish(self, **updates: Mapping) -> None:
        """Merge ``updates`` into each section of the state and commit it. A value of None removes the entry."""
        state = {
            section: {
                name: value
                for name, value in {**entries, **updates.get(section, {})}.items()
                if value is not None
            }
            for section, entries in self._state.items()
        }
        try:
            self._files.create_text(
                self._commit_file(self.version + 1), json.dumps(state)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job ran; run the job again"
            ) from exc
        self.version, self._state = self.version + 1, state
        self._refresh_views(updates.get("datasets", ()))
        log.info("committed version %d of %s", self.version, self.path)

    def _refresh_views(self, datasets: Collection[str]) -> None:
        for name, view in self._state["views"].items():
            if view["dataset"] not in self:
                self.spark.catalog.dropTempView(name)
            elif view["dataset"] in datasets:
                self.read(view["dataset"]).select(
                    *view["columns"]
                ).createOrReplaceTempView(name)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, lo=1, key=is_missing) - 1


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
