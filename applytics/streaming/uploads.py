"""Streaming jobs that standardize uploaded JSON files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from applytics.functions.json_values import string_member
from applytics.operators import uploads
from applytics.operators.naming import Standardizer
from applytics.schemas import STANDARD_COLUMNS, UNKNOWN_UNIVERSITY
from applytics.sources.folders import open_folder
from applytics.sources.intake import IngestionTracker
from applytics.sources.json_lists import payload_items
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Change, Store
from applytics.sources.tables import repartition_for_parsing
from applytics.streaming.runner import replay, start, create_trigger_stream

_STANDARD_NAMES_SCHEMA = "file_id long, row_no long, llm_generated_program string, llm_generated_university string"


def standardize_payloads(
    files: DataFrame, store: Store, standardizer: Standardizer, every: str | None = None
) -> StreamingQuery:
    """Apply rule-based name standardization to the rows in a stream of ``record_files``.

    Falls back to a row's ``university`` field if its program text contains no university.
    Appends to ``standardized`` (JSON Lines with all original keys), to ``standard_names`` (the
    names by file and row) and to ``rejected_uploads``.
    """

    def process_batch(batch: DataFrame) -> list[Change]:
        items = _with_input_names(
            payload_items(repartition_for_parsing(batch)), standardizer
        )
        return _build_standardized_changes(
            materialize(uploads.with_lines(items)), standardizer
        )

    store.create("standard_names", _STANDARD_NAMES_SCHEMA)
    return start(files, store, "standardize_payloads", process_batch, every)


def standardize_arrivals(
    path: str, store: Store, standardizer: Standardizer, every: str | None = None
) -> StreamingQuery:
    """Watch a directory of JSON files and standardize the new rows in added or modified files.

    Writes the same output as :func:`standardize_payloads`, plus an ingestion receipt per file in ``watched_upload_files``.
    """
    tracker = IngestionTracker(open_folder(store.spark, path), store, "watched_upload")

    def process_batch(_: DataFrame) -> list[Change]:
        if (files := tracker.changed_files()).isEmpty():
            return []
        items, receipts = tracker.take(
            files, partial(_with_input_names, standardizer=standardizer)
        )
        return [*_build_standardized_changes(items, standardizer), *receipts]

    store.create("standard_names", _STANDARD_NAMES_SCHEMA)
    return start(
        create_trigger_stream(store.spark),
        store,
        "standardize_arrivals",
        process_batch,
        every,
    )


def stream_standardize_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize uploaded files as they land, append JSON Lines, and return each row's standardized names."""
    store = Store(spark, out_dir)
    standardizer = Standardizer.read(spark, data_dir)
    replay(
        data_dir,
        "record_files",
        "file_id",
        store,
        partial(standardize_payloads, standardizer=standardizer),
    )
    return store.read("standard_names").withColumn("row_no", col("row_no").cast("int"))


def _with_input_names(items: DataFrame, standardizer: Standardizer) -> DataFrame:
    split_items = standardizer.rules.with_split(
        items.withColumn("program_text", string_member("members", "program", ""))
    )
    fallback_university = string_member(
        "members", "university", default=UNKNOWN_UNIVERSITY
    )
    return split_items.withColumn(
        "university",
        coalesce(nullif("university", lit(UNKNOWN_UNIVERSITY)), fallback_university),
    )


def _build_standardized_changes(
    items: DataFrame, standardizer: Standardizer
) -> list[Change]:
    standardized = standardizer.with_generated_names(
        uploads.objects(items), spread_by="line"
    )
    return [
        Append("standardized", uploads.json_lines(standardized), "text"),
        Append(
            "standard_names",
            standardized.select("file_id", "row_no", *STANDARD_COLUMNS.values()),
        ),
        Append("rejected_uploads", uploads.unusable(items)),
    ]
