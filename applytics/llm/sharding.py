"""Shard a corpus so that linked documents are co-located, using balanced label propagation in native Spark.

Linked documents are first grouped by the minimum id among themselves and their neighbours, which groups copies of
a text, for example. They are sorted by group and range-partitioned into equal parts, so only groups on a shard
boundary start out split. In each pass, every document then proposes a move to the shard with the most of its
neighbours. Adjacent documents never move in the same pass, so every move reduces the edge cut. Moves are accepted
in order of gain, subject to quotas: opposite flows between two shards cancel out, and any surplus must fit in the
target's remaining capacity, with a slack of one document. Finally, unlinked documents are used to even out the
shard sizes.
"""

from __future__ import annotations

import logging
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    when,
    xxhash64,
)

from applytics.llm.corpus import stored, texts
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.sources.scratch import release, scratch_scope

log = logging.getLogger(__name__)

# Bounds the size of the quota and load tables, which have one row per shard or pair of shards.
MAX_SHARDS = 1024

_ROW_ORDER = ["doc_id", "text_crc32", "size", "row"]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each document to the minimum id with the same text.

    Returns (``doc_id``, ``other_id``) edges that form a star per duplicate group, rather than all pairs.
    """
    digests = stored(texts(docs).select("doc_id", unhex(md5("text")).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("n_rows")
    )
    duplicate_groups = stored(groups.filter(col("n_rows") > 1))
    links = lookup(
        digests,
        duplicate_groups,
        ["digest"],
        spread_by="doc_id",
        how="inner",
        counted_in="n_rows",
    )
    return links.filter(col("doc_id") != col("other_id")).select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = 8,
    *,
    balance: Literal["bytes", "rows"] = "bytes",
    max_passes: int = 10,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, cutting few ``links`` (``doc_id``, ``other_id``).

    The other output columns are ``doc_id``, ``size`` (UTF-8 bytes plus one) and ``text_crc32``. When balancing by
    ``bytes``, no shard exceeds the mean size by more than one document; by ``rows``, counts differ by at most one.
    Balance takes priority: a group of linked documents too large for one shard is split. Slots are ordered by id,
    nulls first.

    Null and empty texts have size 1, and long texts are never truncated. Rows with the same id share their links,
    but each gets its own slot, even exact duplicates. Rows with null ids have no links. Links are undirected and
    deduplicated; self-loops and links to unknown or null ids are ignored. Ties are broken by hash, so the result
    does not depend on partitioning. Empty input returns no rows. Other input columns are ignored.
    """
    if not 1 <= n_shards <= MAX_SHARDS or balance not in ("bytes", "rows"):
        raise ValueError(
            f"n_shards must be from 1 to {MAX_SHARDS}, and balance 'bytes' or 'rows'"
        )
    size = octet_length("text").cast("long") + 1
    with scratch_scope() as retain:
        weighted_df = stored(
            texts(docs).select(
                "doc_id",
                size.alias("size"),
                crc32(col("text").cast("binary")).alias("text_crc32"),
                (size if balance == "bytes" else lit(1).cast("long")).alias("weight"),
                # Only used to distinguish otherwise identical rows.
                monotonically_increasing_id().alias("row"),
            )
        )
        total_weight = weighted_df.agg(F.sum("weight")).first()[0] or 0
        capacities = [(total_weight + shard) // n_shards for shard in range(n_shards)]
        labels = _propagate_labels(weighted_df, links, capacities, max_passes)
        balanced_df = _rebalance_shards(
            lookup(weighted_df, labels.drop("weight"), ["doc_id"], spread_by="row"),
            capacities,
        )
        numbered_df = running.with_running_aggregates(
            balanced_df, ["shard"], _ROW_ORDER, slot=running.total(lit(1))
        )
        return retain(
            stored(numbered_df.select("doc_id", "size", "text_crc32", "shard", "slot"))
        )


def find_cut_links(shards: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different shards, with their ``shard`` and ``other_shard``."""
    assignments = stored(shards.select("doc_id", "shard").distinct())
    edges = lookup(
        links.select("doc_id", "other_id"),
        assignments,
        ["doc_id"],
        spread_by="other_id",
        how="inner",
    )
    edges = lookup(
        edges,
        assignments.toDF("other_id", "other_shard"),
        ["other_id"],
        spread_by="doc_id",
        how="inner",
    )
    return edges.filter(col("shard") != col("other_shard")).select(
        "doc_id", "other_id", "shard", "other_shard"
    )


def _propagate_labels(
    df: DataFrame, links: DataFrame, capacities: list[int], max_passes: int
) -> DataFrame:
    """Run label propagation and return the ``weight``, ``degree`` and ``shard`` of each linked ``doc_id``."""
    src, dst = (col(name).cast("long") for name in ("doc_id", "other_id"))
    both_directions = (
        struct(a.alias("doc_id"), b.alias("other_id"))
        for a, b in ((src, dst), (dst, src))
    )
    edges = stored(
        links.filter(src != dst).select(inline(array(*both_directions))).distinct()
    )
    initial_groups = edges.groupBy("doc_id").agg(
        count("*").alias("degree"),
        xxhash64(F.min(least("doc_id", "other_id"))).alias("leader"),
    )
    nodes = stored(
        df.groupBy("doc_id")
        .agg(F.sum("weight").alias("weight"))
        .join(initial_groups, "doc_id")
    )
    labels = stored(
        _distribute_rows(nodes, ["leader", "doc_id"], capacities).drop("leader")
    )
    for _ in range(max_passes):
        with scratch_scope() as retain:
            proposals = stored(_propose_moves(edges, labels))
            if (
                proposals.isEmpty()
                or (
                    moves := _apply_move_quotas(
                        _drop_conflicting_moves(proposals, edges), labels, capacities
                    )
                ).isEmpty()
            ):
                break
            updated_labels = labels.join(moves, "doc_id", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            labels, previous_labels = (
                retain(stored(updated_labels.drop("target"))),
                labels,
            )
        release(previous_labels)
    else:
        log.warning("documents were still moving after %d passes", max_passes)
    return labels


def _join_neighbour_value(
    edges: DataFrame, nodes: DataFrame, value: Column
) -> DataFrame:
    """Inner-join each edge to its destination node's ``value``, using node degree to detect hot keys."""
    neighbours = nodes.select(col("doc_id").alias("other_id"), "degree", value)
    return lookup(
        edges,
        neighbours,
        ["other_id"],
        spread_by="doc_id",
        how="inner",
        counted_in="degree",
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbour_counts = (
        _join_neighbour_value(edges, labels, col("shard").alias("target"))
        .groupBy("doc_id", "target")
        .count()
    )
    same_shard_count = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    return (
        neighbour_counts.join(labels, "doc_id")
        .groupBy(*labels.columns)
        .agg(
            max_by("target", struct("count", xxhash64("doc_id", "target"))).alias(
                "target"
            ),
            (F.max("count") - same_shard_count).alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep proposals that outrank those of all neighbours, since neighbours moving at once could just swap shards."""
    rank = struct("gain", "degree", xxhash64("doc_id").alias("lot"))
    max_neighbour_ranks = (
        _join_neighbour_value(edges, proposals, rank.alias("rival"))
        .groupBy("doc_id")
        .agg(F.max("rival").alias("rival"))
    )
    joined_df = proposals.join(max_neighbour_ranks, "doc_id", "left")
    return stored(
        joined_df.filter(col("rival").isNull() | (rank > col("rival"))).drop("rival")
    )


def _apply_move_quotas(
    proposals: DataFrame, labels: DataFrame, capacities: list[int]
) -> DataFrame:
    """Return the moves (``doc_id``, ``target``) that fit their shard pair's quota, prioritising the highest gain."""
    flows = proposals.groupBy("shard", "target").agg(
        F.sum("weight").alias("wanted"), F.sum("gain").alias("gain")
    )
    shard_pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swapped_weight = least(
        "wanted", F.sum("wanted").over(shard_pair_window) - col("wanted")
    )
    flows = flows.withColumn("surplus", col("wanted") - swapped_weight)
    free_capacity = _lookup_by_shard(_remaining_capacity(labels, capacities), "target")
    # Allocate free capacity to one flow at a time. Split across all flows, each share could be too small for any document.
    priority_window = Window.partitionBy("target").orderBy(
        col("wanted") / col("gain"), "shard"
    )
    rejected_weight = least(
        "surplus",
        greatest(F.sum("surplus").over(priority_window) - free_capacity, lit(0)),
    )
    quotas = flows.select(
        "shard", "target", (col("wanted") - rejected_weight).alias("quota")
    )

    ranked_df = proposals.withColumn("loss", -col("gain"))
    cumulative_df = running.with_running_aggregates(
        ranked_df,
        ["shard", "target"],
        ["loss", "doc_id"],
        ahead=running.total("weight"),
    )
    within_quota = col("ahead") + col("weight") / 2 <= col("quota")
    return stored(
        cumulative_df.join(broadcast(quotas), ["shard", "target"])
        .filter(within_quota)
        .select("doc_id", "target")
    )


def _rebalance_shards(df: DataFrame, capacities: list[int]) -> DataFrame:
    """Evict the lowest-degree rows from overloaded shards, then fill remaining capacity with them and unlinked rows."""
    df = stored(df)
    shard_stats = (
        df.dropna(subset="shard")
        .groupBy("shard")
        .agg(F.sum("weight"), F.max("weight"))
        .collect()
    )
    slack = max((max_weight - 1 for *_, max_weight in shard_stats), default=0)
    if any(load > capacities[shard] + slack for shard, load, _ in shard_stats):
        ranked_df = df.withColumn("looseness", -col("degree"))
        ranked_df = running.with_running_aggregates(
            ranked_df,
            ["shard"],
            ["looseness", *_ROW_ORDER],
            ahead=running.total("weight"),
        )
        within_capacity = (
            col("ahead") + col("weight")
            <= _lookup_by_shard(capacities, "shard") + slack
        )
        df = stored(
            ranked_df.withColumn("shard", when(within_capacity, col("shard"))).select(
                *df.columns
            )
        )
    newly_assigned_df = _distribute_rows(
        df.filter(col("shard").isNull()),
        _ROW_ORDER,
        _remaining_capacity(df, capacities),
    )
    return df.filter(col("shard").isNotNull()).unionByName(newly_assigned_df)


def _distribute_rows(
    df: DataFrame, order_by: list[str], capacities: list[int]
) -> DataFrame:
    """Assign each ``shard`` a contiguous range of rows whose total weight is proportional to its capacity."""
    total_weight = df.agg(F.sum("weight")).first()[0] or 0
    upper_bounds = lit(
        [
            cum_capacity * total_weight // max(1, sum(capacities))
            for cum_capacity in accumulate(capacities)
        ]
    ).cast("array<long>")
    cumulative_df = running.with_running_aggregates(
        df, [], order_by, ahead=running.total("weight")
    )
    midpoint = col("ahead") + col("weight") / 2
    return cumulative_df.withColumn(
        "shard", F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint))
    ).drop("ahead")


def _collect_shard_loads(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("shard").agg(F.sum("weight")).collect())


def _remaining_capacity(df: DataFrame, capacities: list[int]) -> list[int]:
    loads = _collect_shard_loads(df)
    return [
        max(0, capacity - loads.get(shard, 0))
        for shard, capacity in enumerate(capacities)
    ]


def _lookup_by_shard(values: list[int], shard_col: str) -> Column:
    return get(lit(values).cast("array<long>"), shard_col)
