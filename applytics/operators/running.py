"""Skew-tolerant running sums and maxima over groups of any size.

A window function processes a whole group in one task, which is fine except for hot keys.
Those groups are range-partitioned into evenly sized partitions. Windows run within each partition, and the
group's aggregates from other partitions are joined in from a table with one row per partition and hot key.
Inputs small enough to broadcast are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from applytics.operators.joins import hot_key_predicate
from applytics.sources.scratch import is_plain_scan, is_broadcastable, materialize

# Adds one running aggregate column per keyword argument: accumulate(rows, name=running.total(...), ...).
AccumulateFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate from a group's first row to ``last_row``, with a function to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(
        self, group: Sequence[str], order: Sequence[str], value: str | None = None
    ) -> Column:
        window = (
            Window.partitionBy(*group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, self.last_row)
        )
        return self.aggregate(value or self.value).over(window)


def total(value: Column | str) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda offset, local_sum: zeroifnull(offset) + zeroifnull(local_sum),
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def group_total(value: Column | str) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


def group_max(value: Column | str) -> RunningAggregate:
    """Return the maximum over the whole group."""
    return RunningAggregate(value, F.max, coalesce, Window.unboundedFollowing)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. ``order`` must be unique within a group; an empty ``group`` treats all rows as one."""
    return apply_running_steps(
        rows, group, order, lambda df, accumulate: accumulate(df, **columns)
    )


def apply_running_steps(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    steps: Callable[[DataFrame, AccumulateFn], DataFrame],
) -> DataFrame:
    """Apply ``steps``, whose running aggregates may depend on each other, handling hot keys separately."""
    rows = rows if is_plain_scan(rows) else materialize(rows)
    accumulate = partial(_accumulate_within_groups, group, order)
    if is_broadcastable(rows):
        return steps(rows.coalesce(1), accumulate)
    if not group:
        return _apply_range_partitioned(rows, group, order, steps)
    is_hot_key = hot_key_predicate(rows, group)
    if is_hot_key is None:
        return steps(rows, accumulate)
    return steps(rows.filter(~is_hot_key), accumulate).unionByName(
        _apply_range_partitioned(rows.filter(is_hot_key), group, order, steps)
    )


def _apply_range_partitioned(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    steps: Callable[[DataFrame, AccumulateFn], DataFrame],
) -> DataFrame:
    # Materialize so that each row's partition id stays stable if later stages are recomputed.
    ranged = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    return steps(ranged, partial(_accumulate_across_ranges, group, order)).drop(
        "_range"
    )


def _accumulate_within_groups(
    group: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
    **columns: RunningAggregate,
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.merge(lit(None), agg.over(group, order))
            for name, agg in columns.items()
        }
    )


def _accumulate_across_ranges(
    group: Sequence[str],
    order: Sequence[str],
    ranged: DataFrame,
    **columns: RunningAggregate,
) -> DataFrame:
    partition_columns = [*group, "_range"]
    # A struct join key makes the join null-safe for the group columns.
    join_key = struct(*partition_columns).alias("_part")
    cross_range_aggs = (
        ranged.groupBy(*partition_columns)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
        .select(
            join_key,
            *(
                agg.over(group, ["_range"], name).alias(name)
                for name, agg in columns.items()
            ),
        )
    )
    merged_columns = {
        name: agg.merge(col(name), agg.over(partition_columns, order))
        for name, agg in columns.items()
    }
    return (
        ranged.select("*", join_key)
        .join(broadcast(cross_range_aggs), "_part")
        .withColumns(merged_columns)
        .drop("_part")
    )
