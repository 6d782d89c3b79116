"""Streaming jobs that emit events and intake counts from delivered records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    timestamp_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from applytics.functions.measures import SCORE_LIMITS
from applytics.operators import records, running
from applytics.operators.joins import lookup
from applytics.operators.rows import last_per_key
from applytics.plans.loading import VERSION_ORDER_COLUMNS
from applytics.schemas import TABLE_SCHEMAS
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Change, Replace, Store
from applytics.sources.tables import applicants, open_applicants_store
from applytics.streaming.runner import replay, start
from applytics.streaming.state import track_earliest_versions

ALERT_LIMITS = {score: SCORE_LIMITS[score] for score in ("gre", "gre_aw")}


def alert_on_scores(
    delivered: DataFrame,
    store: Store,
    every: str | None = None,
    limits: Mapping[str, float] = ALERT_LIMITS,
) -> StreamingQuery:
    """Append to ``score_alerts`` the first valid record in which a post's score exceeds its limit.

    Streaming state tracks the alerts already raised. Within a micro-batch, the lowest ``record_no`` comes first.
    """
    scores_over_limit = {
        score: when(col(score) > limit, col(score)) for score, limit in limits.items()
    }
    violations = (
        records.typed(delivered, "id", "record_no", "scraped_at")
        .withColumns(scores_over_limit)
        .unpivot(["id", "record_no", "scraped_at"], list(limits), "score", "value")
        .filter(col("value").isNotNull())
        .withColumn("arrived_at", current_timestamp())
    )
    order_columns = ["arrived_at", "record_no", "scraped_at", "value"]
    alerts = track_earliest_versions(violations, ["id", "score"], order_columns).drop(
        "arrived_at"
    )
    store.create("score_alerts", alerts.schema)
    return start(
        alerts,
        store,
        "alert_on_scores",
        lambda batch: [Append("score_alerts", batch)],
        every,
    )


def track_statuses(
    delivered: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to ``status_changes`` every record that changes a post's status. Records arrive in ``record_no`` order.

    A post's current status comes from its most recently scraped record so far, or initially from the
    store's ``applicants`` table. Records scraped earlier than that are stale and are ignored.

    Current statuses are stored in the ``statuses`` table. A per-key stateful operator would process all
    records of a hot key in one task, whereas a running maximum over the batch is distributed across many.
    """
    store.create(
        "statuses", "id long, status string, scraped_at timestamp_ntz, record_no long"
    )
    posts = applicants(store, for_small_batches=True)
    statuses = KeyedTable(store, "statuses", ["id"])
    versioned_status = struct(*VERSION_ORDER_COLUMNS, "status")

    def process_batch(batch: DataFrame) -> list[Change]:
        updates = (
            batch.select("id", "status", *VERSION_ORDER_COLUMNS)
            .dropna(subset=["id", "status"])
            .distinct()
        )
        ids = materialize(batch.select("id").distinct())
        initial_statuses = posts.around(ids).selectExpr("p_id AS id", "status")
        previous_statuses = materialize(
            statuses.around(ids)
            .unionByName(initial_statuses, allowMissingColumns=True)
            .join(ids, "id", "left_semi")
            .groupBy("id")
            .agg(F.max(versioned_status).alias("stored"))
        )
        new_updates = lookup(updates, previous_statuses, ["id"], spread_by="record_no")
        new_updates = new_updates.filter(
            "stored.record_no IS NULL OR record_no > stored.record_no"
        )
        in_order_updates = materialize(
            running.with_running_aggregates(
                new_updates,
                ["id"],
                ["record_no"],
                earlier=running.preceding_max(versioned_status),
            )
            .select(*updates.columns, greatest("stored", "earlier").alias("known"))
            .filter("known.scraped_at IS NULL OR scraped_at >= known.scraped_at")
        )
        status_changes = in_order_updates.filter("status != known.status").selectExpr(
            "record_no",
            "id",
            "known.status AS old_status",
            "status AS new_status",
            "scraped_at",
        )
        latest_statuses = last_per_key(
            in_order_updates.drop("known"), ["id"], VERSION_ORDER_COLUMNS
        )
        return [
            Append("status_changes", status_changes),
            statuses.merging(latest_statuses),
        ]

    store.create(
        "status_changes",
        "record_no long, id long, old_status string, new_status string, scraped_at timestamp_ntz",
    )
    return start(delivered, store, "track_statuses", process_batch, every)


def count_intake(
    delivered: DataFrame, store: Store, every: str | None = None, late_hours: int = 24
) -> StreamingQuery:
    """Maintain ``daily_intake`` counts by scrape date and status, and append late records to ``late_records``.

    Records arrive in ``batch_id`` order. A record is late if it was scraped more than ``late_hours`` before the latest
    record of any earlier load batch. Unlike a watermark, this does not depend on micro-batch boundaries.
    """

    def process_batch(batch: DataFrame) -> list[Change]:
        batch_max_times = materialize(
            _compute_batch_max_times(batch, store.read("batch_clock"))
        )
        is_late = col("scraped_at") < timestamp_add(
            "hour", lit(-late_hours), "newest_before"
        )
        enriched = lookup(batch, batch_max_times, ["batch_id"], spread_by="record_no")

        # Duplicates of a record share its batch_id, so only the newest counted_records files can contain one.
        min_batch_id = batch.agg(F.min("batch_id")).first()[0]
        already_counted = store.read("counted_records").filter(
            col("batch_id") >= min_batch_id
        )
        flagged = enriched.select(
            "record_no", "batch_id", "scraped_at", "status", is_late.alias("is_late")
        )
        new_records = materialize(
            flagged.distinct().join(already_counted, "record_no", "left_anti")
        )
        late_records = (
            enriched.filter(is_late)
            .select(*batch.columns)
            .distinct()
            .join(already_counted, "record_no", "left_anti")
        )

        increments = new_records.selectExpr(
            "date(scraped_at)",
            "status",
            "int(is_late IS NOT TRUE)",
            "int(is_late IS TRUE)",
        )
        intake = (
            store.read("daily_intake").union(increments).groupBy("scrape_day", "status")
        )
        # Only load batches that advanced the maximum event time can affect future lateness checks.
        high_water_marks = batch_max_times.filter(
            "newest_before IS NULL OR newest > newest_before"
        ).drop("newest_before")
        return [
            Replace(
                "daily_intake",
                intake.agg(
                    F.sum("n_on_time").alias("n_on_time"),
                    F.sum("n_late").alias("n_late"),
                ),
            ),
            Append("late_records", late_records),
            Append("counted_records", new_records.select("record_no", "batch_id")),
            Replace("batch_clock", high_water_marks),
        ]

    store.create(
        "daily_intake", "scrape_day date, status string, n_on_time long, n_late long"
    )
    store.create("late_records", TABLE_SCHEMAS["raw_records"])
    store.create("counted_records", "record_no long, batch_id long")
    store.create("batch_clock", "batch_id long, newest timestamp_ntz")
    return start(delivered, store, "count_intake", process_batch, every)


def stream_score_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise one alert per post and score the first time a test score exceeds its valid maximum."""
    store = Store(spark, out_dir)
    replay(data_dir, "raw_records", "record_no", store, alert_on_scores)
    return store.read("score_alerts")


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an event whenever a known post's status changes, such as from wait listed to accepted."""
    store = open_applicants_store(spark, data_dir, out_dir)
    replay(data_dir, "raw_records", "record_no", store, track_statuses)
    return store.read("status_changes")


def stream_daily_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count streamed records by scrape date and status, and store those over a day late in ``late_records``."""
    store = Store(spark, out_dir)
    replay(data_dir, "raw_records", "batch_id", store, count_intake)
    return store.read("daily_intake")


def _compute_batch_max_times(
    delivered: DataFrame, stored_max_times: DataFrame
) -> DataFrame:
    """Return each load batch's maximum scrape time (``newest``) and the maximum over all earlier batches."""
    scrape_times = delivered.select("batch_id", "scraped_at").union(stored_max_times)
    max_times = scrape_times.groupBy("batch_id").agg(
        F.max("scraped_at").alias("newest")
    )
    return running.with_running_aggregates(
        max_times, [], ["batch_id"], newest_before=running.preceding_max("newest")
    )
