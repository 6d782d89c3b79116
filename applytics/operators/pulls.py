"""Determine which pages a series of incremental pulls reads and which posts it inserts.

A pull paginates through the newest-first listing until it reaches a known post: one whose id is at or
below the high-water mark. The mark depends only on the ids that earlier pulls saw, not on the rows they
inserted, so it is a running maximum and all pulls can be processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from applytics.operators import pages, records, running
from applytics.operators.rows import first_per_key
from applytics.sources.scratch import materialize

HTTP_OK = 200


def greatest_id(posts: DataFrame, known_id: int | None = None) -> int | None:
    """Return the table's high-water mark (its maximum ``p_id``), or None if it is empty.

    Passing a ``known_id``, such as a previous mark, enables data skipping for lower ids.
    It never changes the result.
    """
    if (
        known_id is not None
        and (max_id := greatest_id(posts.filter(col("p_id") >= known_id))) is not None
    ):
        return max_id
    max_row = posts.select("p_id").orderBy(desc("p_id")).first()
    return max_row and max_row.p_id


def parse_fetched_entries(fetches: DataFrame) -> DataFrame:
    """Apply ``pages.parse_entries`` to every fetch.

    A failed fetch has no entries, and its ``defect`` is ``timeout`` or ``http_error``.
    """
    status = col("http_status")
    failure_reason = when(status.isNull(), "timeout").when(
        status != HTTP_OK, "http_error"
    )
    responses = fetches.withColumn("html", when(status == HTTP_OK, col("html")))
    return pages.parse_entries(responses).withColumn(
        "defect", coalesce(failure_reason, "defect")
    )


def parse_fetched_records(
    fetches: DataFrame, base_url: str = pages.BASE_URL
) -> DataFrame:
    """Return :func:`parse_fetched_entries` with record fields added, materialized to avoid reparsing."""
    return materialize(
        pages.with_record_fields(parse_fetched_entries(fetches), base_url)
    )


def build_page_plan(entries: DataFrame, stored_mark: int | None) -> DataFrame:
    """Return one row per pull and page with its latest fetch, the pull's high-water mark and an ``is_read`` flag.

    Only the latest fetch of a page is used. An invalid page voids its whole pull. A valid pull reads up to
    and including the first page that is not full or contains a known post.
    """
    initial_mark = lit(stored_mark).cast("long")

    def flag_pages_to_read(
        pages_df: DataFrame, accumulate: running.AccumulateFn
    ) -> DataFrame:
        # Emit a pull's maximum id only on its last page, so that it does not affect the pull's own mark.
        pull_max_id = when(
            ~col("is_void") & (col("page") == col("last_page")), col("top_id")
        )
        page_counts = (
            accumulate(pages_df, seen=running.preceding_max(pull_max_id))
            .withColumn("mark", greatest("seen", initial_mark))
            .withColumn(
                "n_old",
                size(F.filter("ids", lambda post_id: post_id <= col("mark"))).cast(
                    "long"
                ),
            )
            .withColumn("n_new", size("ids") - col("n_old"))
        )
        is_stop_page = (col("n_entries") < pages.ENTRIES_PER_PAGE) | (col("n_old") > 0)
        flagged_df = accumulate(
            page_counts,
            stopped_pull=running.preceding_max(when(is_stop_page, col("pull_id"))),
        )
        return flagged_df.withColumn(
            "is_read", ~col("is_void") & ~col("stopped_pull").eqNullSafe(col("pull_id"))
        )

    pages_with_pull_stats = running.with_running_aggregates(
        _get_latest_fetches(entries),
        ["pull_id"],
        ["page"],
        is_void=running.group_max("is_bad"),
        top_id=running.group_max(array_max("ids")),
        last_page=running.group_max("page"),
    )
    plan = running.apply_running_steps(
        pages_with_pull_stats, [], ["pull_id", "page"], flag_pages_to_read
    )
    return materialize(
        plan.drop("ids", "is_bad", "top_id", "last_page", "seen", "stopped_pull")
    )


def select_new_posts(fetched_records: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the typed, deduplicated rows that the pulls insert, each with its ``pull_id``.

    Every id on a pull's pages advances the high-water mark of later pulls, so no two pulls can insert the same id.
    """
    read_pages = plan.filter("is_read").select("fetch_id", "mark")
    new_records = (
        fetched_records.filter(pages.is_well_formed())
        .join(read_pages, "fetch_id")
        .filter("mark IS NULL OR id > mark")
    )
    candidates = records.typed(new_records, "pull_id", "page", "entry_no")
    return first_per_key(candidates, ["p_id"], ["page", "entry_no"]).drop(
        "page", "entry_no"
    )


def summarize_pulls(
    plan: DataFrame,
    new_posts: DataFrame,
    stored_mark: int | None,
    previous_summaries: DataFrame,
) -> DataFrame:
    """Summarize each pull: start time, pages read, rows inserted and the table's maximum id afterwards.

    ``previous_summaries`` come from earlier runs. An existing summary is kept unless its pull has new
    fetches, in which case it is updated and the row counts of both runs are summed.
    """
    combined_df = plan.unionByName(
        new_posts.select("pull_id", "p_id"), allowMissingColumns=True
    )
    combined_df = combined_df.unionByName(
        previous_summaries.select("pull_id", struct("*").alias("old")),
        allowMissingColumns=True,
    )
    pulls = combined_df.groupBy("pull_id").agg(
        F.min("first_fetched_at").alias("started_at"),
        F.sum("n_fetches").alias("n_fetches"),
        count_if("is_read").alias("pages_read"),
        F.max("is_void").alias("is_void"),
        count("p_id").alias("n_added"),
        F.max("p_id").alias("top_id"),
        F.max("old").alias("old"),
    )
    has_changed = expr(
        "old IS NULL OR n_added > 0 OR n_fetches > old.n_fetches OR is_void != (old.outcome = 'void')"
    )
    rows_added = col("n_added") + zeroifnull("old.rows_added")
    outcome = (
        when(rows_added > 0, "loaded")
        .when(col("is_void"), "void")
        .otherwise("nothing_new")
    )
    previous_mark = when(col("old").isNull(), lit(stored_mark).cast("long")).otherwise(
        col("old.max_id")
    )
    max_id = greatest("top_id", previous_mark)
    return running.with_running_aggregates(
        pulls, [], ["pull_id"], top_before=running.preceding_max(max_id)
    ).select(
        "pull_id",
        least("started_at", "old.started_at").alias("started_at"),
        greatest("n_fetches", "old.n_fetches").alias("n_fetches"),
        greatest(when(has_changed, col("pages_read")), "old.pages_read").alias(
            "pages_read"
        ),
        rows_added.alias("rows_added"),
        when(has_changed, outcome).otherwise(col("old.outcome")).alias("outcome"),
        greatest(max_id, "top_before").alias("max_id"),
    )


def _get_latest_fetches(entries: DataFrame) -> DataFrame:
    fetches = entries.groupBy("pull_id", "page", "fetch_id", "fetched_at").agg(
        F.max((col("entry_no") == 0) & col("defect").isNotNull()).alias("is_bad"),
        F.max("entry_no").cast("long").alias("n_entries"),
        # Safe to collect: there is one list per fetched page, so its size is bounded by the page size.
        collect_list(when(pages.is_well_formed(), col("id"))).alias("ids"),
    )
    return (
        fetches.groupBy("pull_id", "page")
        .agg(
            count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            max_by(struct("fetch_id", "is_bad", "n_entries", "ids"), "fetch_id").alias(
                "latest"
            ),
        )
        .select("pull_id", "page", "n_fetches", "first_fetched_at", "latest.*")
    )
