"""Validation, repair and history jobs for raw records, run before or alongside the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    inline,
    sha2,
    struct,
    to_json,
    unhex,
)

from applytics.functions import values
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.plans.loading import VERSION_ORDER_COLUMNS, quarantine_records
from applytics.schemas import RECORD_SCHEMA
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table


def build_status_history(raw_records: DataFrame) -> DataFrame:
    """Collapse each post's consecutive records with the same status into one row with a validity period (SCD Type 2)."""
    reports = (
        raw_records.select("id", "status", *VERSION_ORDER_COLUMNS)
        .dropna(subset=["id", "status"])
        .distinct()
    )
    return running.apply_running_steps(
        reports, ["id"], VERSION_ORDER_COLUMNS, _compute_status_runs
    )


def record_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that fail type conversion, and return one row per invalid id, date or score."""
    store = Store(spark, out_dir)
    store.commit(quarantine_records(read_table(spark, data_dir, "raw_records"), store))
    field_errors = store.read("rejected_records").select(
        "record_no", "batch_id", "id", inline("problems")
    )
    return field_errors.select(
        "record_no", "field", "batch_id", "id", "reason", "raw_value"
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that would violate the unique key on load, with the number of distinct versions of each."""
    raw_records = read_table(spark, data_dir, "raw_records").filter(
        col("id").isNotNull()
    )
    id_stats = raw_records.groupBy("id").agg(
        count("*").alias("n_rows"),
        (F.min("record_no") < F.max("record_no")).alias("is_resent"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    # Only resent ids need distinct counts. Compare a hash of their 18 text fields, since these may be long.
    resent_ids = materialize(id_stats.filter("is_resent").select("id"))
    content_hash = unhex(sha2(to_json(array(*RECORD_SCHEMA.names[1:])), 256))
    count_columns = {
        "n_deliveries": "record_no",
        "n_batches": "batch_id",
        "n_versions": content_hash,
    }
    distinct_counts = (
        lookup(raw_records, resent_ids, ["id"], spread_by="record_no", how="left_semi")
        .groupBy("id")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in count_columns.items()
            )
        )
    )
    stored_ids = read_table(spark, data_dir, "applicants").selectExpr(
        "p_id AS id", "true AS is_stored"
    )
    return (
        id_stats.join(stored_ids, "id", "left")
        .join(distinct_counts, "id", "left")
        .fillna({"is_stored": False, **dict.fromkeys(count_columns, 1)})
        .filter("is_stored OR n_rows > 1")
        .select(
            "id",
            "is_stored",
            "n_rows",
            *count_columns,
            "first_batch_id",
            "last_batch_id",
        )
    )


def status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write each post's status history, with validity periods, from its raw records."""
    store = Store(spark, out_dir)
    store.commit(
        Replace(
            "status_history",
            build_status_history(read_table(spark, data_dir, "raw_records")),
        )
    )
    return store.read("status_history")


def repair_decision_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``accepted`` and ``rejected`` where an older parser left them unset, and infer each decision's year."""
    status = col("status")
    status_date = col("status_date")
    accepted, rejected = (
        values.decision_date(status, status_date, decision)
        for decision in ("Accepted", "Rejected")
    )
    is_unchanged = accepted.eqNullSafe(col("accepted")) & rejected.eqNullSafe(
        col("rejected")
    )
    return (
        read_table(spark, data_dir, "raw_records")
        .select(
            "record_no",
            "id",
            "status",
            "status_date",
            "accepted",
            "rejected",
            "date_added",
        )
        .distinct()
        .withColumn("added_on", values.short_date(col("date_added")))
        .withColumn(
            "decided_on", values.infer_latest_date(status_date, col("added_on"))
        )
        .select(
            "record_no",
            "id",
            accepted.alias("accepted"),
            rejected.alias("rejected"),
            (~is_unchanged).alias("was_repaired"),
            "decided_on",
            datediff("added_on", "decided_on").alias("lag_days"),
        )
    )


def _compute_status_runs(
    reports: DataFrame, accumulate: running.AccumulateFn
) -> DataFrame:
    with_previous = accumulate(
        reports,
        previous=running.preceding_max(struct(*VERSION_ORDER_COLUMNS, "status")),
    )
    with_run_starts = with_previous.withColumn(
        "starts_run", expr("int(status IS DISTINCT FROM previous.status)")
    ).drop("previous")
    with_run_counts = accumulate(
        with_run_starts, n_runs_before=running.total("starts_run")
    )
    # Every record counts toward its own run. A record that starts a run also sets valid_to on the previous run.
    run_events = with_run_counts.selectExpr(
        "id",
        """stack(2, int(n_runs_before + starts_run), status, scraped_at, NULL,
                    int(n_runs_before * starts_run), NULL, NULL, scraped_at) AS (version_no, status, since, until)""",
    )
    return (
        run_events.filter("version_no > 0")
        .groupBy("id", "version_no")
        .agg(
            F.max("status").alias("status"),
            count("since").alias("n_records"),
            F.min("since").alias("valid_from"),
            F.max("until").alias("valid_to"),
        )
    )
