"""Jobs that process pages fetched by incremental pulls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, max_by, min_by, sha2, when

from applytics.operators import pages, pulls, records
from applytics.operators.scorecard import scorecard
from applytics.schemas import RECORD_SCHEMA
from applytics.sources.keyed import KeyedTable, build_append_if_absent
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Replace, Store
from applytics.sources.tables import (
    applicants,
    open_applicants_store,
    read_documents,
    read_table,
)

FETCH_ENTRY_KEY = ("fetch_id", "entry_no")

_LOAD_LOG_SCHEMA = (
    "pull_id long, started_at timestamp_ntz, n_fetches long, pages_read long, rows_added long, outcome string, "
    "max_id long"
)


@dataclass(frozen=True)
class PullResult:
    """The rows added by a run and the high-water mark it started from."""

    added: DataFrame
    mark: int | None

    @property
    def max_id(self) -> int | None:
        """The maximum id in the table after the run."""
        max_added_id = pulls.greatest_id(self.added)
        return self.mark if max_added_id is None else max_added_id


def apply_pulls(
    fetches: DataFrame,
    store: Store,
    base_url: str = pages.BASE_URL,
    known_id: int | None = None,
) -> PullResult:
    """Append new posts from fetched pages to the store's ``applicants`` table, which may be empty or missing.

    The new rows, the ``load_log`` entries and the quarantined ``rejected_fetch_entries`` and
    ``rejected_fetch_records`` are written in a single commit. The job is idempotent: a rerun only
    applies changes caused by fetches that arrived since the last run. Passing a high ``known_id``
    from the table speeds up the high-water mark lookup.
    """
    applicants_table = applicants(store)
    store.create("load_log", _LOAD_LOG_SCHEMA)
    mark = pulls.greatest_id(applicants_table.read(), known_id)
    fetched_records = pulls.parse_fetched_records(fetches, base_url)
    page_plan = pulls.build_page_plan(fetched_records, mark)
    new_posts = materialize(pulls.select_new_posts(fetched_records, page_plan))
    written = store.commit(
        applicants_table.appending(new_posts.drop("pull_id")),
        Replace(
            "load_log",
            pulls.summarize_pulls(page_plan, new_posts, mark, store.read("load_log")),
        ),
        *quarantine_fetched(fetched_records, store),
    )
    return PullResult(applicants_table.read(written["applicants"]), mark)


def quarantine_fetched(fetched_records: DataFrame, store: Store) -> list[Append]:
    """Build the appends that quarantine failed fetches, malformed entries and records with invalid values."""
    lineage_columns = ("pull_id", "page", *FETCH_ENTRY_KEY)
    fetch_ids = fetched_records.select("fetch_id")
    well_formed = fetched_records.filter(pages.is_well_formed()).select(
        *lineage_columns, *RECORD_SCHEMA.names
    )
    return [
        build_append_if_absent(
            store,
            "rejected_fetch_entries",
            pages.get_rejected_entries(fetched_records, lineage_columns),
            FETCH_ENTRY_KEY,
            fetch_ids,
        ),
        build_append_if_absent(
            store,
            "rejected_fetch_records",
            records.rejected(well_formed),
            FETCH_ENTRY_KEY,
            fetch_ids,
        ),
    ]


def open_body_archive(store: Store) -> KeyedTable:
    """Open the ``pull_bodies`` table, creating it if missing. Its key ranges are narrow because bodies are large."""
    store.create("pull_bodies", "pull_id long, page long, fetch_id long, body string")
    return KeyedTable(store, "pull_bodies", ("pull_id", "page"), range_bits=12)


def archive_bodies(fetches: DataFrame, store: Store) -> None:
    """Upsert the body of each page's latest valid fetch into the archive (see :func:`open_body_archive`).

    New pages are appended. Partitions are rewritten only when a later fetch replaces an archived body.
    """
    archive = open_body_archive(store)
    successful_fetches = fetches.filter(col("http_status") == pulls.HTTP_OK).select(
        *archive.key, "fetch_id", "html"
    )
    valid_fetches = materialize(
        pages.with_body(successful_fetches).filter("body != ''")
    )
    # Compare fetches by their keys only, to keep the bodies out of the shuffle.
    incoming_keys = valid_fetches.select(*archive.key, col("fetch_id").alias("offered"))
    archived_keys = archive.around(incoming_keys).select(
        *archive.key, col("fetch_id").alias("archived")
    )
    upsert_keys = materialize(
        incoming_keys.unionByName(archived_keys, allowMissingColumns=True)
        .groupBy(*archive.key)
        .agg(F.max("offered").alias("fetch_id"), F.max("archived").alias("archived"))
        .filter("archived IS NULL OR fetch_id > archived")
    )
    build_change = (
        archive.appending
        if upsert_keys.filter("archived IS NOT NULL").isEmpty()
        else archive.merging
    )
    store.commit(build_change(valid_fetches.join(upsert_keys, "fetch_id", "left_semi")))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum id (where the next pull would stop), the date of that post, and the table's row count."""
    return read_table(spark, data_dir, "applicants").agg(
        F.max("p_id").alias("max_id"),
        max_by("date_added", "p_id").alias("date_added"),
        count("*").alias("n_rows"),
    )


def incremental_pull(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = pages.BASE_URL,
) -> DataFrame:
    """Load new posts from pulled pages and return the added rows. ``load_log`` records the new maximum id."""
    store = open_applicants_store(spark, data_dir, out_dir)
    return apply_pulls(
        read_documents(spark, data_dir, "pull_pages"), store, base_url
    ).added


def pull_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pulls and return the load log: pages read, rows added and the maximum id after each pull."""
    store = open_applicants_store(spark, data_dir, out_dir)
    apply_pulls(read_documents(spark, data_dir, "pull_pages"), store)
    return store.read("load_log")


def pull_then_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pulls, publish the refreshed scorecard, and return each metric's value before and after."""
    store = open_applicants_store(spark, data_dir, out_dir)
    before = scorecard(store.read("applicants")).withColumnRenamed(
        "value", "value_before"
    )
    apply_pulls(read_documents(spark, data_dir, "pull_pages"), store)
    store.commit(Replace("scorecard", scorecard(store.read("applicants"))))
    return before.join(
        store.read("scorecard").withColumnRenamed("value", "value_after"),
        ["question_no", "metric"],
    )


def pull_page_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pull's high-water mark, the page where it stops, and whether a bad page invalidates it."""
    entries = pulls.parse_fetched_entries(read_documents(spark, data_dir, "pull_pages"))
    page_plan = pulls.build_page_plan(
        entries, pulls.greatest_id(read_table(spark, data_dir, "applicants"))
    )
    return page_plan.select(
        "pull_id", "page", "mark", "n_entries", "n_new", "n_old", "is_void", "is_read"
    )


def entries_missed_by_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that appear on pulled pages but were never loaded, with the reason for each."""
    posts = read_table(spark, data_dir, "applicants")
    fetched_records = pulls.parse_fetched_records(
        read_documents(spark, data_dir, "pull_pages")
    )
    page_plan = pulls.build_page_plan(fetched_records, pulls.greatest_id(posts))
    loaded_ids = posts.select(col("p_id").alias("id")).union(
        pulls.select_new_posts(fetched_records, page_plan).select("p_id")
    )
    missed_posts = (
        fetched_records.filter(pages.is_well_formed())
        .groupBy("id")
        .agg(
            count("*").alias("n_sightings"),
            F.min("fetch_id").alias("fetch_id"),
            min_by("pull_id", "fetch_id").alias("pull_id"),
        )
        .join(loaded_ids, "id", "left_anti")
    )
    reason = (
        when(col("is_read").isNull(), "superseded")
        .when(col("is_void"), "void_pull")
        .when(~col("is_read"), "after_stop")
        .when(col("id") <= col("mark"), "below_mark")
        .otherwise("bad_value")
    )
    joined = missed_posts.join(
        page_plan.select("fetch_id", "mark", "is_void", "is_read"), "fetch_id", "left"
    )
    return joined.select(
        "id", "n_sightings", "fetch_id", "pull_id", reason.alias("reason")
    )


def archive_pull_bodies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the result body of every pulled page for later cleaning, and return each body's length and hash."""
    store = Store(spark, out_dir)
    archive_bodies(read_documents(spark, data_dir, "pull_pages"), store)
    body_stats = (
        open_body_archive(store)
        .read()
        .select(
            "pull_id",
            "page",
            "fetch_id",
            length("body").cast("long").alias("body_chars"),
            sha2("body", 256).alias("body_sha256"),
        )
    )
    fetch_counts = (
        read_table(spark, data_dir, "pull_pages")
        .groupBy("pull_id", "page")
        .agg(count("*").alias("n_fetches"))
    )
    return fetch_counts.join(body_stats, ["pull_id", "page"], "left")
