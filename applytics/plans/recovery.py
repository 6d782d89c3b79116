"""Repair quarantined records so that a malformed date or score does not drop the whole post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, translate, when

from applytics.functions import values
from applytics.functions.text import trim
from applytics.operators import records
from applytics.operators.joins import lookup
from applytics.operators.rows import with_pushdown_barrier
from applytics.plans.loading import quarantine_records
from applytics.schemas import MISSING_SCORE, SCORE_COLUMNS, SCORES
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import applicants, open_applicants_store, read_table


def recover_rejected_records(store: Store, valid_ids: DataFrame) -> DataFrame:
    """Repair the store's ``rejected_records``, append posts that would otherwise be lost, and return each outcome.

    Dates may have surrounding whitespace, an "Added on " prefix, a full month name, or ISO format (2026-06-03).
    Scores may use a decimal comma; any that remain invalid are treated as missing and counted in
    ``n_scores_lost``. The ``outcome`` is ``no_id``, ``bad_date``, ``known_id`` (already stored, or in the ``id``
    column of ``valid_ids``), ``repeated_id`` (recovered from an earlier record) or ``recovered``. The quarantine
    table is not modified. Records with the first two outcomes go to ``unrecoverable_records`` with their ``reason``.
    """
    applicants_table = applicants(store)
    repaired = materialize(
        _repair_records(KeyedTable(store, "rejected_records").read())
    )

    sort_key = struct("record_no", "fingerprint")
    recoverable = repaired.filter(col("reason").isNull())
    stored_ids = applicants_table.around(recoverable.select("id")).select("p_id")
    known_ids = (
        valid_ids.select("id")
        .union(stored_ids)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    first_per_id = materialize(
        recoverable.groupBy("id")
        .agg(F.min(sort_key).alias("first"))
        .join(known_ids, "id", "left")
    )
    outcome = (
        when(col("is_known"), "known_id")
        .when(sort_key > col("first"), "repeated_id")
        .otherwise("recovered")
    )
    classified = (
        lookup(repaired, first_per_id, ["id"], spread_by="fingerprint")
        .withColumn("outcome", coalesce("reason", outcome))
        .withColumns(
            {
                column: col("mended")[column]
                for column in ("date_added", *SCORES, "n_scores_lost")
            }
        )
    )
    store.commit(
        applicants_table.appending(
            records.records_to_posts(classified.filter("outcome = 'recovered'"))
        ),
        Replace(
            "unrecoverable_records",
            repaired.filter(col("reason").isNotNull()).drop("mended"),
        ),
    )
    return classified.select("record_no", "id", "outcome", "mended.*")


def recover_quarantined_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records, repair their dates and scores where possible, and load the recovered posts."""
    store = open_applicants_store(spark, data_dir, out_dir)
    raw_records = read_table(spark, data_dir, "raw_records")
    store.commit(quarantine_records(raw_records, store))
    return recover_rejected_records(store, raw_records.filter(~records.is_bad()))


def _repair_records(rejected_df: DataFrame) -> DataFrame:
    """Add a ``mended`` struct of repaired values, and a ``reason`` if unrecoverable. Valid fields keep their values."""
    scores = (
        values.score(translate(trim(field), ",", ".")).alias(column)
        for field, column in SCORE_COLUMNS.items()
    )
    parsed = with_pushdown_barrier(
        rejected_df,
        _date=values.parse_lenient_date(col("date_added")),
        _scores=struct(*scores),
    )
    repaired_values = struct(
        col("_date").alias("date_added"),
        *(
            coalesce(f"_scores.{column}", lit(MISSING_SCORE)).alias(column)
            for column in SCORES
        ),
        sum(col(f"_scores.{column}").isNull().cast("int") for column in SCORES).alias(
            "n_scores_lost"
        ),
    )
    reason = when(col("id").isNull(), "no_id").when(col("_date").isNull(), "bad_date")
    return parsed.select(
        *rejected_df.columns, repaired_values.alias("mended"), reason.alias("reason")
    )
