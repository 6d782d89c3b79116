"""Determine which batches commit in a load where each batch is atomic.

Batches are applied in order, and a rejected batch does not block later ones, so a batch's outcome can depend on
the outcomes of earlier batches. This only affects batches that share an id with another valid batch; all others
are resolved by a single aggregation. A *claim* is a (``batch_id``, ``id``) pair: a batch's attempt to insert an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from applytics.operators import records, running
from applytics.operators.clusters import with_connected_component
from applytics.operators.joins import lookup
from applytics.session import LOCAL_CLAIMS_CONF, get_size_limit
from applytics.sources.scratch import materialize, release, scratch_scope

COMMITTED = "committed"

_REJECTED_IDS_PER_BATCH = 10_000


def compute_batch_outcomes(incoming: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each batch's size and outcome, with the row count and maximum id of ``posts`` after that batch."""
    return with_table_state(resolve_batch_outcomes(incoming, posts))


def resolve_batch_outcomes(incoming: DataFrame, posts: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with each batch's ``n_records``, ``top_id`` and ``outcome``.

    Existing ``posts`` are treated as a committed batch with a null ``batch_id``, which sorts first.
    """
    with scratch_scope() as keep:
        claims = incoming.groupBy("batch_id", "id")
        claims = materialize(
            claims.agg(
                count("*").alias("n_rows"), F.max(records.is_bad()).alias("is_bad")
            )
        )
        existing_ids = posts.selectExpr("p_id AS id", "1L AS n_rows")
        shared_ids = materialize(
            claims.unionByName(existing_ids, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                count("*").alias("n_claims"),
                F.max(col("batch_id").isNull()).alias("is_stored"),
            )
            .filter("id IS NOT NULL AND n_claims > 1")
        )
        claims = lookup(claims, shared_ids, ["id"], spread_by="batch_id")
        rejection_reason = (
            when(F.max("is_bad"), "bad_value")
            .when(F.max("n_rows") > 1, "repeated_id")
            .when(F.max("is_stored"), "stored_id")
        )
        batches = materialize(
            claims.unionByName(existing_ids, allowMissingColumns=True)
            .groupBy("batch_id")
            .agg(
                F.sum("n_rows").alias("n_records"),
                F.max("id").alias("top_id"),
                rejection_reason.alias("fault"),
            )
        )
        conflicting_claims = claims.filter("NOT is_stored").select("batch_id", "id")
        valid_batches = batches.filter("fault IS NULL")
        rejected = _find_conflicting_batches(
            materialize(
                lookup(
                    conflicting_claims,
                    valid_batches,
                    ["batch_id"],
                    spread_by="id",
                    how="left_semi",
                )
            )
        )
        resolved = batches.join(
            rejected.withColumn("lost", lit("stored_id")), "batch_id", "left"
        )
        outcome = coalesce("fault", "lost", lit(COMMITTED)).alias("outcome")
        return keep(
            materialize(resolved.select("batch_id", "n_records", "top_id", outcome))
        )


def with_table_state(outcomes: DataFrame) -> DataFrame:
    """Add the ``table_rows`` and ``max_id`` after each batch to the output of :func:`resolve_batch_outcomes`."""
    is_committed = col("outcome") == COMMITTED
    rows_added = when(is_committed, col("n_records")).otherwise(0)
    max_id_added = when(is_committed, col("top_id"))
    running_aggs = {
        "rows_before": running.total(rows_added),
        "top_before": running.preceding_max(max_id_added),
    }
    return (
        running.with_running_aggregates(outcomes, [], ["batch_id"], **running_aggs)
        .filter(col("batch_id").isNotNull())
        .select(
            "batch_id",
            "n_records",
            "outcome",
            (col("rows_before") + rows_added).alias("table_rows"),
            greatest("top_before", max_id_added).alias("max_id"),
        )
    )


def _find_conflicting_batches(claims: DataFrame) -> DataFrame:
    """Return the batches rejected because they share an id with an earlier committed batch.

    A batch that is the earliest to claim all of its ids commits, and the batches that conflict with it are rejected.
    This resolves most batches at once, but only two per iteration in a chain of overlapping batches. Each iteration
    therefore also splits the unresolved batches into connected components, which share no ids, and one task per
    component sequentially resolves a bounded number of its earliest claims.
    """
    limit = get_size_limit(claims.sparkSession, LOCAL_CLAIMS_CONF)
    rejected = claims.select("batch_id").limit(0)
    while not claims.select(lit(0)).coalesce(1).offset(limit).isEmpty():
        with scratch_scope() as keep:
            pending = materialize(_build_conflict_queues(claims))
            unblocked = (
                pending.groupBy("batch_id")
                .agg(F.min("first_batch").alias("first"))
                .filter("first = batch_id")
            )
            rejected_directly, pending = _eliminate_conflicts(pending, unblocked)
            earliest_claims = materialize(
                _earliest_claims_per_component(pending, limit)
            )
            earliest_rejected = _resolve_conflicts_sequentially(
                earliest_claims.repartition("component")
            )
            rejected_by_scan, pending = _eliminate_conflicts(
                pending, earliest_claims.select("batch_id").subtract(earliest_rejected)
            )
            rejected = rejected.union(
                keep(materialize(rejected_directly.union(rejected_by_scan)))
            )
            release(claims)
            claims = keep(pending)
    return rejected.union(
        _resolve_conflicts_sequentially(
            claims.withColumn("component", lit(0)).coalesce(1)
        )
    )


def _build_conflict_queues(claims: DataFrame) -> DataFrame:
    """Add ``first_batch``, the earliest batch that claims the same id, to each claim.

    Ids claimed by the same set of batches are deduplicated to one representative id.
    """
    batch_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "batch_id")) for seed in range(2))
    )
    queues = claims.groupBy("id").agg(
        F.min("batch_id").alias("first_batch"), batch_set_hash.alias("rivals_digest")
    )
    distinct_queues = materialize(
        queues.groupBy("first_batch", "rivals_digest").agg(F.min("id").alias("id"))
    )
    claim_keys = claims.select("batch_id", "id")
    return lookup(
        claim_keys,
        distinct_queues.drop("rivals_digest"),
        ["id"],
        spread_by="batch_id",
        how="inner",
    )


def _earliest_claims_per_component(claims: DataFrame, limit: int) -> DataFrame:
    """Return the claims of each component's earliest batches, with a ``component`` column.

    Whole batches are selected in order, up to a total of ``limit`` claims per component.
    """
    batches = (
        claims.groupBy("batch_id")
        .agg(count("*").alias("n_claims"))
        .withColumn("node", col("batch_id"))
    )
    with_components = with_connected_component(
        batches,
        claims.selectExpr("batch_id AS node", "first_batch AS other").distinct(),
    )
    with_totals = running.with_running_aggregates(
        with_components, ["component"], ["batch_id"], n_before=running.total("n_claims")
    )
    selected_batches = materialize(
        with_totals.filter(col("n_before") + col("n_claims") <= limit).select(
            "batch_id", "component"
        )
    )
    return lookup(claims, selected_batches, ["batch_id"], spread_by="id", how="inner")


def _eliminate_conflicts(
    claims: DataFrame, committed_batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batches that conflict with ``committed_batches``, and the claims of the batches still unresolved."""
    committed_claims = lookup(
        claims,
        materialize(committed_batches),
        ["batch_id"],
        spread_by="id",
        how="left_semi",
    )
    committed_ids = materialize(committed_claims.selectExpr("id", "batch_id AS winner"))
    resolved = materialize(
        lookup(claims, committed_ids, ["id"], spread_by="batch_id", how="inner")
        .groupBy("batch_id")
        .agg(F.max(col("winner") != col("batch_id")).alias("has_lost"))
    )
    unresolved_claims = lookup(
        claims, resolved, ["batch_id"], spread_by="id", how="left_anti"
    )
    return resolved.filter("has_lost").select("batch_id"), materialize(
        unresolved_claims
    )


def _resolve_conflicts_sequentially(claims: DataFrame) -> DataFrame:
    """Return the rejected batches, with each task scanning its components in ``batch_id`` order."""

    def iter_rejected_batch_ids(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[int]:
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        for _, component_rows in groupby(rows, itemgetter(0)):
            committed_ids = set()
            for batch_id, batch_rows in groupby(component_rows, itemgetter(1)):
                if committed_ids.isdisjoint(
                    ids := {post_id for _, _, post_id in batch_rows}
                ):
                    committed_ids |= ids
                else:
                    yield batch_id

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"batch_id": list(ids)})
            for ids in batched(
                iter_rejected_batch_ids(record_batches), _REJECTED_IDS_PER_BATCH
            )
        )

    sorted_claims = claims.select("component", "batch_id", "id").sortWithinPartitions(
        "component", "batch_id"
    )
    return sorted_claims.mapInArrow(resolve_partition, "batch_id long")
