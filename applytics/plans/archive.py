"""Parsing jobs and data quality checks for the archive of saved result pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from applytics.functions.markup import text_of
from applytics.functions.text import squeeze
from applytics.operators import pages, records, running
from applytics.operators.joins import lookup
from applytics.operators.rows import first_per_key
from applytics.schemas import APPLICANTS_SCHEMA, RECORD_SCHEMA, STANDARD_COLUMNS
from applytics.sources.json_files import with_json_keys
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_documents, read_table

POSITION_COLUMNS = ("page", "entry_no")


def clean_archive(
    archive: DataFrame,
    store: Store,
    base_url: str = pages.BASE_URL,
    strict: bool = False,
) -> DataFrame:
    """Parse archived pages into records, and return them with their page and entry number.

    Overwrites ``records`` (JSON Lines), ``page_bodies`` and ``rejected_entries`` in the store. With
    ``strict``, a malformed page or entry fails the job before any of these outputs is written.
    """
    parsed_entries = materialize(
        pages.with_record_fields(pages.parse_entries(archive), base_url)
    )
    rejects = pages.get_rejected_entries(parsed_entries, POSITION_COLUMNS)
    if strict:
        records.require_no_rejects(
            rejects.drop("markup"),
            "the archive has pages or entries that cannot be cleaned",
        )
    cleaned_records = parsed_entries.filter(pages.is_well_formed()).select(
        *POSITION_COLUMNS, *RECORD_SCHEMA.names
    )
    store.commit(
        Replace(
            "records", with_json_keys(cleaned_records.drop(*POSITION_COLUMNS)), "json"
        ),
        Replace("page_bodies", pages.with_body(archive).filter("body != ''")),
        Replace("rejected_entries", rejects),
    )
    return cleaned_records


def extract_archived_posts(cleaned_records: DataFrame) -> DataFrame:
    """Cast archive records to typed posts and deduplicate by id, keeping the first valid record and its page."""
    return first_per_key(
        records.typed(cleaned_records, *POSITION_COLUMNS), ["p_id"], POSITION_COLUMNS
    ).drop("entry_no")


def full_scrape_to_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = pages.BASE_URL,
    strict: bool = False,
) -> DataFrame:
    """Parse all archived result pages into 19-field records and write them as JSON."""
    return clean_archive(
        read_documents(spark, data_dir, "page_archive"),
        Store(spark, out_dir),
        base_url,
        strict,
    )


def page_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the malformed pages and entries, and quarantine their markup."""
    rejects = pages.get_rejected_entries(
        pages.parse_entries(read_documents(spark, data_dir, "page_archive")),
        POSITION_COLUMNS,
    )
    store = Store(spark, out_dir)
    store.commit(Replace("rejected_entries", rejects))
    return store.read("rejected_entries").drop("markup")


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode archived pages into classified HTML table rows with their text, for debugging the parser."""
    pages_with_rows = pages.with_rows(read_documents(spark, data_dir, "page_archive"))
    return pages_with_rows.select(
        "page", posexplode("rows").alias("place", "row")
    ).select(
        "page",
        (col("place") + 1).alias("row_no"),
        "row.kind",
        "row.entry_no",
        squeeze(text_of(col("row.content"))).alias("row_text"),
    )


def page_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect layout changes by checking each archived page for twenty entries and ads in the expected positions."""

    def filter_rows_by_kind(kind: str) -> Column:
        return F.filter("rows", lambda row: row["kind"] == kind)

    n_entries = size(filter_rows_by_kind("primary"))
    page_size = pages.ENTRIES_PER_PAGE
    half_page = pages.ENTRIES_PER_PAGE // 2
    n_expected_ads = (
        when(n_entries >= page_size, 3).when(n_entries > half_page, 2).otherwise(0)
    )
    ad_positions_match = filter_rows_by_kind("ad")["entry_no"] == F.slice(
        lit([half_page, half_page, page_size]), lit(1), n_expected_ads
    )
    return pages.with_rows(read_documents(spark, data_dir, "page_archive")).select(
        "page",
        "has_body",
        size("rows").cast("long").alias("n_rows"),
        n_entries.cast("long").alias("n_entries"),
        size(filter_rows_by_kind("comment")).cast("long").alias("n_comments"),
        size(filter_rows_by_kind("ad")).cast("long").alias("n_ads"),
        (n_entries == page_size).alias("is_full"),
        (col("has_body") & ad_positions_match).alias("ads_in_place"),
    )


def ignored_score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score boxes that the parser drops, to detect unknown or duplicate score labels."""
    entries = pages.parse_entries(
        read_documents(spark, data_dir, "page_archive")
    ).filter(pages.is_well_formed())
    boxes = pages.with_score_boxes(entries).select(
        *POSITION_COLUMNS,
        "id",
        col("boxes.score").alias("scores"),
        posexplode_outer("boxes").alias("place", "box"),
    )
    later_scores = F.slice("scores", col("place") + 2, size("scores"))
    is_overwritten = array_contains(later_scores, col("box.score"))
    reason = when(col("box.score").isNull(), "unknown").when(
        is_overwritten, "overwritten"
    )
    ignored_boxes = boxes.withColumn("reason", reason).dropna(
        subset=["place", "reason"]
    )
    return ignored_boxes.selectExpr(
        *POSITION_COLUMNS, "place + 1 AS box_no", "id", "box.text AS box_text", "reason"
    )


def listing_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and out-of-order posts, which break the newest-first order that the high-water mark relies on."""
    entries = pages.parse_entries(read_documents(spark, data_dir, "page_archive"))
    listing = materialize(
        entries.filter(pages.is_well_formed()).select(*POSITION_COLUMNS, "id")
    )
    duplicate_ids = materialize(
        listing.groupBy("id")
        .agg(F.min(struct(*POSITION_COLUMNS)).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    with_previous = running.with_running_aggregates(
        listing,
        [],
        POSITION_COLUMNS,
        previous=running.preceding_max(struct(*POSITION_COLUMNS, "id")),
    )
    is_duplicate = struct(*POSITION_COLUMNS) > col("first")
    violation_kind = when(is_duplicate, "repeat").when(
        col("id") > col("previous.id"), "out_of_order"
    )
    return (
        lookup(with_previous, duplicate_ids, ["id"], spread_by="page")
        .filter(violation_kind.isNotNull())
        .select(
            *POSITION_COLUMNS,
            "id",
            col("previous.id").alias("prev_id"),
            violation_kind.alias("kind"),
            coalesce("first.page", "page").alias("first_page"),
        )
    )


def reconcile_archive_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the archived pages and compare each post with its row in ``applicants``."""
    compare_columns = [
        column
        for column in APPLICANTS_SCHEMA.names[1:]
        if column not in STANDARD_COLUMNS.values()
    ]
    archived_posts = extract_archived_posts(
        pages.clean_pages(read_documents(spark, data_dir, "page_archive"))
    )
    stored_posts = read_table(spark, data_dir, "applicants").select(
        "p_id", struct(*compare_columns).alias("stored")
    )
    mismatched_columns = concat_ws(
        ",",
        *(
            expr(f"if({name} <=> stored.{name}, NULL, '{name}')")
            for name in compare_columns
        ),
    )
    match_status = expr(
        "CASE WHEN differing IS NULL THEN 'missing' WHEN differing = '' THEN 'same' ELSE 'different' END"
    )
    return (
        archived_posts.join(stored_posts, "p_id", "left")
        .withColumn("differing", when(col("stored").isNotNull(), mismatched_columns))
        .select("p_id", "page", match_status.alias("verdict"), "differing")
    )
