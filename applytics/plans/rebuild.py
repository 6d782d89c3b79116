"""End-to-end pipeline from archived pages to the scorecard, in stages that can resume after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from applytics.operators import pages, records
from applytics.operators.naming import Standardizer
from applytics.operators.scorecard import DEFAULT_QUESTIONS, Questions, scorecard
from applytics.plans.archive import POSITION_COLUMNS, extract_archived_posts
from applytics.schemas import RECORD_SCHEMA
from applytics.session import changed_settings
from applytics.sources.json_files import with_field_names, with_json_keys
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import scratch_scope
from applytics.sources.store import Change, Replace, Store
from applytics.sources.tables import fingerprint, read_documents

IS_REJECT = "is_reject"

# One open writer per ``is_reject`` value lets a task skip sorting. Spark falls back to a sort on reaching the limit.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def rebuild(
    archive: DataFrame,
    standardizer: Standardizer,
    store: Store,
    run_id: str,
    questions: Questions = DEFAULT_QUESTIONS,
    base_url: str = pages.BASE_URL,
) -> DataFrame:
    """Clean, standardize, load and analyse an archive, and return the scorecard.

    Every stage commits its output. Unparseable entries remain in ``cleaned_records`` with their ``defect``,
    and the next stage quarantines them. Both ``cleaned_records`` and ``standardized_records`` are partitioned
    by ``is_reject``, so quarantining scans only the rejected rows. Rerunning with the same ``run_id`` resumes
    after the last completed stage; a new ``run_id`` triggers a full rebuild.
    """

    def clean() -> list[Change]:
        parsed = pages.with_record_fields(pages.parse_entries(archive), base_url)
        flagged = parsed.withColumn(IS_REJECT, col("defect").isNotNull())
        return [Replace("cleaned_records", flagged, partition_by=IS_REJECT)]

    def standardize() -> list[Change]:
        valid_df, rejected_df = _split_valid_and_rejected(store.read("cleaned_records"))
        cleaned = valid_df.filter(pages.is_well_formed()).select(
            *POSITION_COLUMNS, *RECORD_SCHEMA.names
        )
        standardized = standardizer.with_generated_names(cleaned, spread_by="page")
        flagged = standardized.withColumn(IS_REJECT, records.is_bad())
        return [
            Replace(
                "standardized_records",
                with_json_keys(flagged),
                "json",
                partition_by=IS_REJECT,
            ),
            Replace(
                "rejected_entries",
                pages.get_rejected_entries(rejected_df, POSITION_COLUMNS),
            ),
        ]

    def load() -> list[Change]:
        valid_df, rejected_df = _split_valid_and_rejected(
            with_field_names(store.read("standardized_records"))
        )
        applicants_change = KeyedTable(store, "applicants").replacing(
            extract_archived_posts(valid_df).drop("page")
        )
        return [
            applicants_change,
            Replace("rejected_archive_records", records.rejected(rejected_df)),
        ]

    def analyse() -> list[Change]:
        return [Replace("scorecard", scorecard(store.read("applicants"), questions))]

    writer_id = f"rebuild {run_id}"
    for step, stage in enumerate((clean, standardize, load, analyse)):
        if not store.has_reached(writer_id, step):
            settings = _UNSORTED_WRITE_CONF if stage in (clean, standardize) else {}
            with scratch_scope(), changed_settings(store.spark, settings):
                store.commit(*stage(), progress={writer_id: step})
    return store.read("scorecard")


def archive_to_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all outputs from archived pages, reusing completed stages if the inputs are unchanged."""
    run_id = fingerprint(spark, data_dir, "page_archive", "canon_lines", "name_rules")
    archive = read_documents(spark, data_dir, "page_archive")
    return rebuild(
        archive, Standardizer.read(spark, data_dir), Store(spark, out_dir), run_id
    )


def _split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stage's output into valid and rejected rows. Without ``is_reject``, return all rows for both."""
    if IS_REJECT not in df.columns:
        return df, df
    return df.filter(~col(IS_REJECT)).drop(IS_REJECT), df.filter(IS_REJECT).drop(
        IS_REJECT
    )
