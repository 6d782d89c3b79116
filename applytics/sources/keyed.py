"""Parquet tables with a unique key, partitioned by id range.

Ids increase over time, so a batch of inserts and updates touches few ranges. Appends and upserts join against
only those partitions: the others are neither listed nor read, and an upsert rewrites the affected ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    zeroifnull,
)

from applytics.operators.joins import KeyBloomFilter, split_by_bloom_filter
from applytics.session import small_scan_partitions
from applytics.sources.scratch import is_plain_scan, is_broadcastable, materialize
from applytics.sources.store import Append, Replace, Store

ID_RANGE = "id_range"
# Range numbers wrap around, which caps the partition count however widely the ids are spread.
MAX_PARTITIONS = 8192

# Number of output files per task and per range that a write may produce to avoid a shuffle.
_FILES_PER_RANGE = 4


@dataclass(frozen=True)
class KeyedTable:
    """A keyed dataset in a store. The first ``key`` column is the id; each range spans 2 ** ``range_bits`` ids.

    Public methods ending in -ing return an uncommitted change, so a job can commit it atomically with others.
    A table that is still a shallow clone of an input is unpartitioned until its first upsert.
    """

    store: Store
    dataset: str
    key: Sequence[str] = ("p_id",)
    range_bits: int = 22

    @property
    def is_empty(self) -> bool:
        return self.dataset not in self.store or not self.store.paths(self.dataset)

    @property
    def is_partitioned(self) -> bool:
        return (
            self.is_empty or self.store.layout(self.dataset)["partition_by"] == ID_RANGE
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``paths`` written by a commit."""
        return self.store.read(self.dataset, paths).drop(ID_RANGE)

    def around(self, ids: DataFrame) -> DataFrame:
        """Read the partitions covering the ids in the first column of ``ids``, to prune a join against them."""
        return (
            self._partitions(self._ranges_of(ids)) if self._can_prune() else self.read()
        )

    def away_from(self, ids: DataFrame) -> DataFrame:
        """Read the partitions that :meth:`around` prunes."""
        if not self._can_prune():
            return self.read(paths=[])
        ranges = set(self._ranges_of(ids))
        return self.read(
            [
                path
                for range_id, path in self.store.partitions(self.dataset)
                if range_id not in ranges
            ]
        )

    def appending(self, df: DataFrame, *, shuffle: bool = True) -> Append:
        """Append rows whose keys are known to be unique and new. Without ``shuffle``, each task writes its own rows."""
        if not self.is_partitioned:
            return Append(self.dataset, df)
        df_with_range = (
            self._clustered(df) if shuffle else df.withColumn(ID_RANGE, self._range())
        )
        return Append(self.dataset, df_with_range, partition_by=ID_RANGE)

    def appending_new(self, df: DataFrame, ids: DataFrame | None = None) -> Append:
        """Append the rows whose key is not already in the table. Keys must be unique in ``df``.

        Passing a materialized table of all their ``ids`` avoids materializing ``df`` to find its ranges.
        """
        if self.is_empty:
            return self.appending(df)
        if ids is None:
            df = materialize(df) if self._can_prune() and not is_plain_scan(df) else df
            ids = df.select(*self.key)
        return self.appending(df.join(self.around(ids), list(self.key), "left_anti"))

    def merging(
        self,
        df: DataFrame,
        covered_keys: KeyBloomFilter | None = None,
        changed_ids: DataFrame | None = None,
    ) -> Replace:
        """Upsert rows by key. Keys must be unique in ``df``.

        A caller that has read all existing rows matching a Bloom filter can supply a materialized row for each one and
        pass the filter as ``covered_keys``, which saves a scan and a join. The partitions containing ``changed_ids``
        (by default, all ids in ``df``) are rewritten.
        """
        df = df if is_plain_scan(df) or covered_keys else materialize(df)
        keys = df.select(*self.key)
        if self.is_empty:
            return self.replacing(self.read().unionByName(df, allowMissingColumns=True))
        ranges, existing = self._touched_by(
            keys if changed_ids is None else changed_ids
        )
        if changed_ids is not None and ranges is not None:
            df = df.filter(self._range().isin(ranges))
        if covered_keys:
            _, unmatched = split_by_bloom_filter(existing, covered_keys)
        elif is_broadcastable(keys):
            unmatched = existing.join(broadcast(keys), list(self.key), "left_anti")
        else:
            candidates, unmatched = split_by_bloom_filter(existing, keys)
            df = candidates.join(keys, list(self.key), "left_anti").unionByName(
                df, allowMissingColumns=True
            )
        merged = self._staying(unmatched).unionByName(
            self._clustered(df), allowMissingColumns=True
        )
        return Replace(self.dataset, merged, partition_by=ID_RANGE, partitions=ranges)

    def updating(
        self, condition: Column, df: DataFrame, changed_ids: DataFrame
    ) -> Replace:
        """Replace the rows matching ``condition`` with ``df``, which must be materialized and have one row for each.

        No join is needed. Only the partitions containing ``changed_ids`` are rewritten.
        """
        ranges, existing = self._touched_by(changed_ids)
        unmatched = self._staying(existing.filter(~coalesce(condition, lit(False))))
        updated = self._ranged(
            df if ranges is None else df.filter(self._range().isin(ranges)), df
        )
        return Replace(
            self.dataset,
            unmatched.unionByName(updated),
            partition_by=ID_RANGE,
            partitions=ranges,
        )

    def partitioning(self) -> Replace:
        """Rewrite a shallow clone of an input as a partitioned table with its own files."""
        return Replace(self.dataset, self._staying(self.read()), partition_by=ID_RANGE)

    def replacing(self, df: DataFrame) -> Replace:
        """Overwrite the whole table. Keys must be unique in ``df``."""
        return Replace(self.dataset, self._clustered(df), partition_by=ID_RANGE)

    def _can_prune(self) -> bool:
        return (
            not self.is_empty
            and self.is_partitioned
            and len(dict(self.store.partitions(self.dataset))) > 1
        )

    def _range(self, id_column: str | None = None) -> Column:
        return pmod(
            shiftright(zeroifnull(id_column or self.key[0]), self.range_bits),
            MAX_PARTITIONS,
        ).cast("int")

    def _ranges_of(self, ids: DataFrame) -> list[int]:
        return ids.agg(collect_set(self._range(ids.columns[0]))).first()[0]

    def _partitions(self, ranges: Sequence[int]) -> DataFrame:
        partition_filter = (
            f"{ID_RANGE} IN ({', '.join(map(str, ranges))})" if ranges else "false"
        )
        range_ids = set(ranges)
        folders = [
            path
            for range_id, path in self.store.partitions(self.dataset)
            if range_id in range_ids
        ]
        return (
            self.store.read(self.dataset, folders)
            .filter(partition_filter)
            .drop(ID_RANGE)
        )

    def _touched_by(self, ids: DataFrame) -> tuple[list[int] | None, DataFrame]:
        """Return the ranges to rewrite and their rows, or None and all rows if the table is not yet partitioned."""
        if self.is_empty or not self.is_partitioned:
            return None, self.read()
        ranges = self._ranges_of(ids)
        return ranges, self._partitions(ranges)

    def _staying(self, df: DataFrame) -> DataFrame:
        """Add the range column to existing table rows. No shuffle is needed if the table is already partitioned."""
        return (
            df.withColumn(ID_RANGE, self._range())
            if self.is_partitioned
            else self._ranged(df, self.read())
        )

    def _ranged(self, df: DataFrame, scan: DataFrame) -> DataFrame:
        """Add the range column to a subset of ``scan``, shuffling only if the scan spreads ranges over many tasks."""
        task_ranges = scan.select(
            spark_partition_id().alias("task"), self._range().alias(ID_RANGE)
        ).distinct()
        max_files = _FILES_PER_RANGE * (
            size(collect_set("task")) + size(collect_set(ID_RANGE))
        )
        with small_scan_partitions(scan.sparkSession):
            needs_shuffle = task_ranges.agg(count("*") > max_files).first()[0]
        return (
            self._clustered(df)
            if needs_shuffle
            else df.withColumn(ID_RANGE, self._range())
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Add the range column and rebalance by it, so tasks are evenly sized and each writes to few partitions."""
        return df.withColumn(ID_RANGE, self._range()).hint("rebalance", ID_RANGE)


def build_append_if_absent(
    store: Store,
    dataset: str,
    df: DataFrame,
    key: Sequence[str],
    ids: DataFrame | None = None,
) -> Append:
    """Build an append of the rows whose ``key`` is not yet in a log dataset, such as a quarantine table.

    ``ids`` is a single increasing column of the source batch; rows with the same key must have the same id.
    If given, the log is partitioned by id range (nulls go in the first), so a batch does not scan the full history.
    """
    if ids is None:
        return Append(
            dataset,
            (
                df.join(store.read(dataset), list(key), "left_anti")
                if dataset in store
                else df
            ),
        )
    log_table = KeyedTable(store, dataset, ids.columns)
    new_rows = (
        df
        if log_table.is_empty
        else df.join(log_table.around(ids), list(key), "left_anti")
    )
    return log_table.appending(new_rows, shuffle=False)
