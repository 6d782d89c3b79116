"""Streaming jobs over fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from applytics.operators import pages, pulls, records
from applytics.plans.pulls import FETCH_ENTRY_KEY, quarantine_fetched
from applytics.sources.store import Change, Replace, Store
from applytics.sources.tables import (
    applicants,
    open_applicants_store,
    read_table,
    table_paths,
)
from applytics.streaming.runner import replay, start
from applytics.streaming.state import (
    shuffle_for_reuse,
    track_earliest_versions,
    start_with_state_updates,
)


def ingest_pages(
    fetches: DataFrame,
    store: Store,
    every: str | None = None,
    base_url: str = pages.BASE_URL,
) -> StreamingQuery:
    """Insert the first valid occurrence of each post into ``applicants``.

    Streaming state tracks the ids already seen, so only new ids are looked up in the table. There is
    no high-water mark, so late-arriving posts with old ids are also loaded.
    """
    posts = applicants(store, for_small_batches=True)
    parsed = shuffle_for_reuse(
        pages.with_record_fields(pulls.parse_fetched_entries(fetches), base_url),
        *FETCH_ENTRY_KEY,
    )

    def get_valid_records(entries: DataFrame) -> DataFrame:
        return records.typed(entries.filter(pages.is_well_formed()), *FETCH_ENTRY_KEY)

    def process_batch(batch: DataFrame, new_keys: DataFrame) -> list[Change]:
        first_occurrences = (
            get_valid_records(batch)
            .join(new_keys, new_keys.columns, "left_semi")
            .drop(*FETCH_ENTRY_KEY)
            .distinct()
        )
        return [
            posts.appending_new(first_occurrences, new_keys.select("p_id")),
            *quarantine_fetched(batch, store),
        ]

    state_updates = track_earliest_versions(
        get_valid_records(parsed), ["p_id"], FETCH_ENTRY_KEY
    )
    return start_with_state_updates(
        parsed, state_updates, store, "ingest_pages", process_batch, every
    )


def count_fetch_health(
    fetches: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_health``: hourly counts of timeouts, errors, pages without results, and successful pages.

    There is no watermark because late fetches must still be counted; the state is only one small row per hour.
    """
    status = col("http_status")
    fetched_at = col("fetched_at")
    is_http_ok = status == pulls.HTTP_OK
    has_body = col("body") != ""
    # Avoid date_trunc: it converts through the session time zone, which can have DST gaps.
    hour_start = timestamp_add(
        "hour", hour(fetched_at), fetched_at.cast("date").cast("timestamp_ntz")
    )
    hourly_counts = (
        pages.with_body(fetches)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("n_fetches"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(~is_http_ok).alias("n_errors"),
            count_if(is_http_ok & ~has_body).alias("n_no_body"),
            count_if(is_http_ok & has_body).alias("n_ok"),
            F.sum(when(is_http_ok, pages.entry_count("body")).otherwise(0)).alias(
                "n_entries"
            ),
        )
    )

    def process_batch(all_hourly_counts: DataFrame) -> list[Change]:
        return [Replace("fetch_health", all_hourly_counts)]

    store.create("fetch_health", hourly_counts.schema)
    return start(
        hourly_counts,
        store,
        "count_fetch_health",
        process_batch,
        every,
        output_mode="complete",
    )


def stream_pull_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream fetched pages into ``applicants``, inserting each new post exactly once, and return the inserted rows."""
    store = open_applicants_store(spark, data_dir, out_dir)
    replay(data_dir, "pull_pages", "fetch_id", store, ingest_pages)
    current_paths = set(store.paths("applicants"))
    input_paths = set(table_paths(spark, data_dir, "applicants"))
    written_rows = applicants(store).read(sorted(current_paths - input_paths))
    # Partitioning the table copies the input rows into the store's own files, so they must be excluded.
    if not input_paths <= current_paths:
        return written_rows.join(
            read_table(spark, data_dir, "applicants"), "p_id", "left_anti"
        )
    return written_rows


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly counts of errors, timeouts and pages without results from the fetch stream."""
    store = Store(spark, out_dir)
    replay(data_dir, "pull_pages", "fetch_id", store, count_fetch_health)
    return store.read("fetch_health")
