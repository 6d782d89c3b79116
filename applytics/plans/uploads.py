"""Jobs that audit and import uploaded JSON files and standardize the names in their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    substring_index,
    when,
)

from applytics.functions import values
from applytics.functions.json_values import member_types, string_member
from applytics.functions.text import trim
from applytics.operators import replies, uploads
from applytics.operators.joins import lookup
from applytics.operators.naming import NameRules, Standardizer
from applytics.operators.rows import with_pushdown_barrier, last_per_key
from applytics.schemas import (
    APPLICANTS_SCHEMA,
    NAME_KINDS,
    STANDARD_COLUMNS,
    MISSING_TEXT,
)
from applytics.sources.json_lists import payload_items
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Replace, Store
from applytics.sources.tables import read_documents, read_table

# Table column -> JSON key in the legacy export format.
_EXPORT_TEXT_KEYS = {
    "comments": "comments",
    "term": "term",
    "us_or_international": "US/International",
    "degree": "Degree",
}
_EXPORT_SCORE_KEYS = {"gpa": "GPA", "gre": "GRE", "gre_v": "GRE V", "gre_aw": "GRE AW"}


def build_name_lookup(
    objects: DataFrame, model_replies: DataFrame, standardizer: Standardizer
) -> DataFrame:
    """Build a materialized lookup table from ``program_text`` to its ``n_objects`` and two standardized names."""
    text_counts = objects.groupBy("program_text").agg(count("*").alias("n_objects"))
    texts_with_replies = text_counts.join(
        replies.get_latest_replies(model_replies), "program_text", "left"
    )
    resolved = materialize(
        replies.with_resolved_names(texts_with_replies, standardizer.rules).select(
            *text_counts.columns, *NAME_KINDS
        )
    )
    return materialize(
        standardizer.with_generated_names(resolved, spread_by="program_text").drop(
            *NAME_KINDS
        )
    )


def standardize_uploads(
    files: DataFrame,
    model_replies: DataFrame,
    standardizer: Standardizer,
    store: Store,
    append: bool = False,
) -> DataFrame:
    """Standardize each uploaded row's names using the latest model reply for its text, falling back to the rules.

    Writes ``standardized`` (JSON Lines with all original keys) and ``rejected_uploads``, overwriting
    previous output unless ``append`` is set. Returns each row's position, text, URL and standardized names.
    """
    items = materialize(
        uploads.with_lines(
            payload_items(files).withColumn("url", string_member("members", "url"))
        )
    )
    objects = uploads.objects(items)
    name_lookup = build_name_lookup(objects, model_replies, standardizer)
    standardized = lookup(
        objects,
        name_lookup,
        ["program_text"],
        spread_by="file_id",
        counted_in="n_objects",
    )
    change_cls = Append if append else Replace
    store.commit(
        change_cls("standardized", uploads.json_lines(standardized), "text"),
        change_cls("rejected_uploads", uploads.unusable(items)),
    )
    return standardized.select(
        "file_id",
        col("row_no").cast("int"),
        "program_text",
        "url",
        *STANDARD_COLUMNS.values(),
    )


def with_export_fields(items: DataFrame) -> DataFrame:
    """Add typed columns parsed from the legacy export format. Objects without a valid URL or date get a ``defect``."""

    def get_string(key: str, default: str | None = None) -> Column:
        return string_member("members", key, default)

    parsed = with_pushdown_barrier(
        items,
        p_id=values.extract_id_from_url(get_string("url")),
        date_added=values.parse_export_date(get_string("date_added")),
        url=get_string("url"),
        status=trim(substring_index(get_string("status", MISSING_TEXT), " on ", 1)),
        **{
            column: get_string(key, MISSING_TEXT)
            for column, key in _EXPORT_TEXT_KEYS.items()
        },
        **{
            column: values.parse_labelled_score(get_string(key), key)
            for column, key in _EXPORT_SCORE_KEYS.items()
        },
    )
    reject_reason = when(col("p_id").isNull(), "bad_url").when(
        col("date_added").isNull(), "bad_date"
    )
    return parsed.withColumn(
        "defect", coalesce("defect", when(col("row_no") > 0, reject_reason))
    )


def get_latest_exports(parsed_items: DataFrame, rules: NameRules) -> DataFrame:
    """Return the latest valid item per post, with its ``program`` and ``university``. Expects export fields and lines."""
    valid_items = parsed_items.filter("row_no > 0 AND defect IS NULL").drop(
        "shape", "line", "defect", "content"
    )
    return rules.with_split(last_per_key(valid_items, ["p_id"], ["file_id", "row_no"]))


def import_exports(files: DataFrame, rules: NameRules, store: Store) -> DataFrame:
    """Load rows in the legacy export format into the store's ``imported_applicants`` table and return it.

    Keeps the latest row for each post. Rows without a valid URL or date go to ``rejected_exports``.
    """
    parsed_items = materialize(
        uploads.with_lines(with_export_fields(payload_items(files))).drop("line")
    )
    posts = get_latest_exports(parsed_items, rules)
    posts = posts.withColumns(
        {column: lit(MISSING_TEXT) for column in STANDARD_COLUMNS.values()}
    )
    store.commit(
        Replace("imported_applicants", posts.select(*APPLICANTS_SCHEMA.names)),
        Replace("rejected_exports", uploads.unusable(parsed_items)),
    )
    return store.read("imported_applicants")


def standardize_files_to_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, append: bool = False
) -> DataFrame:
    """Add standardized program and university names to every uploaded row, and write JSON Lines."""
    files = read_documents(spark, data_dir, "record_files")
    model_replies = read_table(spark, data_dir, "model_replies")
    return standardize_uploads(
        files,
        model_replies,
        Standardizer.read(spark, data_dir),
        Store(spark, out_dir),
        append,
    )


def import_old_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert uploaded rows in the legacy export format, which the loader cannot read, into typed table rows."""
    files = read_documents(spark, data_dir, "record_files")
    imported = import_exports(
        files, NameRules.read(spark, data_dir), Store(spark, out_dir)
    )
    detail_columns = ("date_added", "status", "term", "us_or_international", "degree")
    return imported.select("p_id", *NAME_KINDS, *detail_columns, *_EXPORT_SCORE_KEYS)


def file_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every uploaded file by its JSON envelope, and count the items and objects in its row array."""
    return uploads.file_summaries(
        payload_items(read_documents(spark, data_dir, "record_files"))
    )


def file_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the uploaded rows to detect schema drift."""
    items = payload_items(read_documents(spark, data_dir, "record_files"))
    members = items.select(
        "file_id", explode(member_types("members")).alias("key_name", "value_type")
    )
    return members.groupBy("key_name", "value_type").agg(
        count("*").alias("n_objects"),
        count_distinct("file_id").alias("n_files"),
        F.min("file_id").alias("first_file_id"),
    )
