"""Streaming jobs that incrementally update the posts table and its scorecard from incoming records."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from applytics.operators import records
from applytics.operators.joins import sparse_join
from applytics.operators.rows import last_per_key
from applytics.operators.scorecard import (
    METRIC_KEY,
    DEFAULT_QUESTIONS,
    Questions,
    tallies_to_answers,
    tallies,
)
from applytics.plans.loading import VERSION_ORDER_COLUMNS, quarantine_records
from applytics.schemas import APPLICANTS_SCHEMA, TABLE_SCHEMAS
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import materialize
from applytics.sources.store import Change, Replace, Store
from applytics.sources.tables import applicants, open_applicants_store
from applytics.streaming.runner import replay
from applytics.streaming.state import track_latest_versions, start_with_state_updates

_VERSION_COLUMNS = ("record_no", "scraped_at")
_VERSIONED_SCHEMA = StructType(
    [
        *APPLICANTS_SCHEMA,
        *(TABLE_SCHEMAS["raw_records"][column] for column in _VERSION_COLUMNS),
    ]
)
_SCORECARD_INPUT_SCHEMA = StructType(
    [field for field in APPLICANTS_SCHEMA if field.name not in ("comments", "url")]
)


def upsert_records(
    delivered: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each post into ``posts``, handling late and duplicate records.

    The streaming state tracks each post's latest version, so stale and duplicate records never reach the table.
    """
    store.create("posts", _VERSIONED_SCHEMA)

    def process_batch(batch: DataFrame, version_updates: DataFrame) -> list[Change]:
        return [
            KeyedTable(store, "posts").merging(_rows_of(version_updates, batch)),
            quarantine_records(batch, store),
        ]

    return start_with_state_updates(
        delivered,
        _get_latest_version_updates(delivered),
        store,
        "upsert_records",
        process_batch,
        every,
    )


def read_current_posts(store: Store) -> DataFrame:
    """Read the table maintained by :func:`upsert_records`, which has one row per post."""
    return KeyedTable(store, "posts").read()


def maintain_scorecard(
    delivered: DataFrame,
    store: Store,
    every: str | None = None,
    questions: Questions = DEFAULT_QUESTIONS,
) -> StreamingQuery:
    """Update ``scorecard`` on each micro-batch to reflect ``applicants`` with the streamed records applied.

    The tallies are fully computed on first start, and recomputed if the table or the questions have changed. Each newer
    version of a post is upserted into ``amended_posts`` and added to the tallies, and the previous one is retracted.
    """
    store.create("amended_posts", _SCORECARD_INPUT_SCHEMA)
    base_table = applicants(store, for_small_batches=True)
    amended_table = KeyedTable(store, "amended_posts")
    metrics = questions.metrics()

    def recompute_tallies(amendments: DataFrame) -> DataFrame:
        return materialize(
            tallies(_apply_amendments(base_table.read(), amendments), metrics)
        )

    def build_scorecard_changes(updated_tallies: DataFrame) -> list[Change]:
        return [
            Replace("tallies", updated_tallies.drop("turnover")),
            Replace("scorecard", tallies_to_answers(updated_tallies)),
        ]

    def process_batch(batch: DataFrame, version_updates: DataFrame) -> list[Change]:
        upserts = materialize(_rows_of(version_updates, batch, _SCORECARD_INPUT_SCHEMA))
        existing = materialize(
            _lookup_existing_versions(upserts.select("p_id"), base_table, amended_table)
        )
        retractions = _apply_amendments(
            existing.filter("NOT is_amended"),
            existing.filter("is_amended").drop("is_amended"),
        )
        deltas = upserts.selectExpr("*", "1 AS sign").union(
            retractions.selectExpr("*", "-1")
        )
        updated_tallies = materialize(
            store.read("tallies")
            .union(
                tallies(deltas, metrics, ["sign"]).selectExpr(
                    *METRIC_KEY, "sign * n", "sign * total"
                )
            )
            .groupBy(*METRIC_KEY)
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.sum(F.abs("total")).alias("turnover"),
            )
        )
        # Retracting an extremely large score causes catastrophic cancellation, so fall back to a full recompute.
        if updated_tallies.filter(
            "isnan(total) OR turnover > 1000 * abs(total)"
        ).first():
            updated_tallies = recompute_tallies(
                _apply_amendments(amended_table.read(), upserts)
            )
        return [
            amended_table.merging(upserts),
            *build_scorecard_changes(updated_tallies),
        ]

    input_hash = int.from_bytes(
        hashlib.sha256(repr((questions, store.paths("applicants"))).encode()).digest()[
            :7
        ]
    )
    if store.progress_of("tallied state") != input_hash:
        store.commit(
            *build_scorecard_changes(recompute_tallies(amended_table.read())),
            progress={"tallied state": input_hash},
        )
    return start_with_state_updates(
        delivered,
        _get_latest_version_updates(delivered),
        store,
        "maintain_scorecard",
        process_batch,
        every,
    )


def stream_record_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of every post from a stream of records, and return the table."""
    store = Store(spark, out_dir)
    replay(data_dir, "raw_records", "record_no", store, upsert_records)
    return read_current_posts(store)


def stream_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the eleven scorecard answers from a stream of new and edited records, and return the final scorecard."""
    store = open_applicants_store(spark, data_dir, out_dir)
    replay(data_dir, "raw_records", "record_no", store, maintain_scorecard)
    return store.read("scorecard")


def _get_latest_version_updates(delivered: DataFrame) -> DataFrame:
    return track_latest_versions(
        records.typed(delivered, *_VERSION_COLUMNS), ["p_id"], VERSION_ORDER_COLUMNS
    )


def _rows_of(
    versions: DataFrame, batch: DataFrame, schema: StructType = _VERSIONED_SCHEMA
) -> DataFrame:
    """Return the batch's latest typed row for each post in ``versions``, projected to ``schema``."""
    typed_rows = records.typed(batch, *_VERSION_COLUMNS).select(
        *dict.fromkeys([*schema.names, *_VERSION_COLUMNS])
    )
    # The latest rows are already sorted by id, so a sort-merge join needs no reshuffle and avoids broadcasting all versions.
    updated_rows = last_per_key(typed_rows, ["p_id"], VERSION_ORDER_COLUMNS).join(
        versions.select("p_id").hint("merge"), "p_id"
    )
    return updated_rows.select(*schema.names)


def _lookup_existing_versions(
    ids: DataFrame, base_table: KeyedTable, amended_table: KeyedTable
) -> DataFrame:
    """Look up ``ids`` in both tables. Edits touch most id ranges, but other posts in those ranges are not shuffled."""
    base_rows, amended_rows = (
        table.around(ids).select(*_SCORECARD_INPUT_SCHEMA.names)
        for table in (base_table, amended_table)
    )
    candidates = base_rows.withColumn("is_amended", lit(False)).union(
        amended_rows.withColumn("is_amended", lit(True))
    )
    return sparse_join(candidates, ids, ["p_id"], "left_semi")


def _apply_amendments(posts: DataFrame, amendments: DataFrame) -> DataFrame:
    return (
        posts.select(*_SCORECARD_INPUT_SCHEMA.names)
        .join(amendments, "p_id", "left_anti")
        .unionByName(amendments)
    )
