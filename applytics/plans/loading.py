"""Load raw records into the applicants table, whose unique key is ``p_id``.

The load strategies differ in how they handle a duplicate id: :func:`append_new_posts` skips it, :func:`upsert_latest`
overwrites the existing post, and :func:`load_batches_strictly` rejects the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from applytics.operators import batches, records
from applytics.operators.joins import KeyBloomFilter, lookup, sparse_join
from applytics.operators.rows import first_per_key, last_per_key
from applytics.schemas import APPLICANTS_SCHEMA, RECORD_SCHEMA
from applytics.sources.json_files import read_records, with_json_keys
from applytics.sources.keyed import build_append_if_absent
from applytics.sources.scratch import materialize
from applytics.sources.store import Append, Replace, Store
from applytics.sources.tables import (
    applicants,
    open_applicants_store,
    read_table,
    repartition_for_parsing,
)

VERSION_ORDER_COLUMNS = ("scraped_at", "record_no")

_IS_CHANGED = "action IN ('inserted', 'updated')"


def quarantine_records(raw_records: DataFrame, store: Store) -> Append:
    """Build a deduplicated append to ``rejected_records`` of the full invalid records and their validation errors."""
    fingerprint = sha2(to_json(struct(*raw_records.columns)), 256)
    rejects = (
        records.rejected(raw_records)
        .withColumn("fingerprint", fingerprint)
        .dropDuplicates(["fingerprint"])
    )
    return build_append_if_absent(
        store, "rejected_records", rejects, ["fingerprint"], raw_records.select("id")
    )


def append_new_posts(
    raw_records: DataFrame,
    store: Store,
    trace: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """Append the first valid record of each post not yet in ``applicants``, and return the appended rows.

    The table is created if it does not exist. The ``trace`` columns are stored with the rows. Invalid
    records are quarantined; with ``strict`` they fail the load before anything is written.
    """
    if strict:
        records.require_no_rejects(
            records.rejected(raw_records).select("id", "problems"),
            "some records cannot be typed",
        )
    table = applicants(store)
    first_records = first_per_key(
        records.typed(raw_records, "record_no", *trace), ["p_id"], ["record_no"]
    ).drop("record_no")
    return table.read(
        store.commit(
            table.appending_new(first_records), quarantine_records(raw_records, store)
        )["applicants"]
    )


def reseed_applicants(
    raw_records: DataFrame, store: Store, schema: StructType = APPLICANTS_SCHEMA
) -> None:
    """Drop ``applicants``, recreate it with ``schema``, and load the records, matching columns by name."""
    store.drop("applicants")
    store.create("applicants", schema)
    append_new_posts(raw_records, store)


def upsert_latest(raw_records: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest valid record of each post, and return the full table with each post's ``action``.

    The partitions covering the incoming ids are scanned once for matching posts. Both the updated
    table and the returned report are derived from that join. Only partitions with an insert or update are
    rewritten.
    """
    table = applicants(store)
    ids = raw_records.select(col("id").alias("p_id"))
    latest = last_per_key(
        records.typed(repartition_for_parsing(raw_records), *VERSION_ORDER_COLUMNS),
        ["p_id"],
        VERSION_ORDER_COLUMNS,
    )
    incoming = latest.select(
        "p_id",
        struct(
            *APPLICANTS_SCHEMA.names, records.content_digest().alias("digest")
        ).alias("new"),
    )
    existing = table.around(ids).withColumn("is_stored", lit(True))
    unaffected = table.away_from(ids)
    id_filter = KeyBloomFilter(ids, existing.schema)
    merged = sparse_join(
        existing,
        incoming,
        ["p_id"],
        "full",
        keys=id_filter,
        then=_resolve_upsert_actions,
    ).drop("is_stored")
    resolved = merged.filter("action IS NOT NULL")
    change = table.merging(
        resolved.drop("action"), id_filter, resolved.filter(_IS_CHANGED).select("p_id")
    )
    store.commit(change, quarantine_records(raw_records, store))
    return merged.unionByName(unaffected, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )


def _resolve_upsert_actions(pairs: DataFrame) -> DataFrame:
    """Resolve each pair of an existing and a ``new`` post to its final values and ``action``, and materialize the result."""
    action = (
        when(col("new").isNull(), "kept")
        .when(col("is_stored").isNull(), "inserted")
        .when(col("new.digest") == records.content_digest(), "unchanged")
        .otherwise("updated")
    )
    merged_columns = {
        name: expr(f"if({_IS_CHANGED}, new.{name}, {name})")
        for name in APPLICANTS_SCHEMA.names
    }
    return materialize(
        pairs.withColumn("action", action)
        .withColumns(merged_columns)
        .drop("new", "is_stored")
    )


def load_batches_strictly(raw_records: DataFrame, store: Store) -> DataFrame:
    """Append whole batches in order, rejecting any with an invalid value or a duplicate or existing id.

    Rows and outcomes are committed atomically, and batches already in ``batch_log`` are skipped,
    so the load is safe to restart. Returns the batch log.
    """
    table = applicants(store)
    if "batch_log" in store:
        raw_records = lookup(
            raw_records,
            store.read("batch_log"),
            ["batch_id"],
            spread_by="record_no",
            how="left_anti",
        )
    outcomes = batches.resolve_batch_outcomes(raw_records, table.read())
    with_outcomes = lookup(
        raw_records, outcomes, ["batch_id"], spread_by="record_no", how="inner"
    )
    accepted = records.typed(with_outcomes.filter(col("outcome") == batches.COMMITTED))
    store.commit(
        table.appending(accepted),
        Append("batch_log", batches.with_table_state(outcomes)),
    )
    return store.read("batch_log")


def consolidate(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """Compact a dataset into evenly sized files after many small appends, and return it.

    An applicants table that still references its input files becomes an independent copy, partitioned by id range.
    """
    store = Store(spark, out_dir)
    if dataset == "applicants":
        store.commit(applicants(store).replacing(store.read(dataset)))
    else:
        layout = store.layout(dataset)
        rebalanced = store.read(dataset).hint(
            "rebalance", *filter(None, [layout["partition_by"]])
        )
        store.commit(Replace(dataset, rebalanced, **layout))
    return store.read(dataset)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return the ordinal position, row count, null count and distinct count of each column."""

    def cast_to_string(field: StructField) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
        return (
            col(field.name) + 0 if field.dataType == DoubleType() else col(field.name)
        ).cast("string")

    cells = table.select(
        posexplode(array(*map(cast_to_string, table.schema))).alias("place", "value")
    )
    column_stats = (
        cells.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("n_null"),
            count("value").alias("n_distinct"),
        )
    )
    columns = table.sparkSession.tvf.posexplode(lit(table.columns)).toDF(
        "place", "column_name"
    )
    return columns.join(column_stats, "place", "left").select(
        "column_name",
        (col("place") + 1).alias("ordinal"),
        *(
            zeroifnull(metric).alias(metric)
            for metric in ("n_rows", "n_null", "n_distinct")
        ),
    )


def bulk_load_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the initial load: stage the records as JSON files, load them into a new table, and return it."""
    store = Store(spark, out_dir)
    raw_records = read_table(spark, data_dir, "raw_records").select(
        "record_no", *RECORD_SCHEMA.names
    )
    store.commit(Replace("staged_records", with_json_keys(raw_records), "json"))
    append_new_posts(
        materialize(read_records(spark, store.paths("staged_records"))), store
    )
    return applicants(store).read()


def reseed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recreate the table with ``degree`` before the score columns, reload the records, and profile the result."""
    column_order = [column for column in APPLICANTS_SCHEMA.names if column != "degree"]
    column_order.insert(column_order.index("gpa"), "degree")
    store = open_applicants_store(spark, data_dir, out_dir)
    reseed_applicants(
        read_table(spark, data_dir, "raw_records"),
        store,
        StructType([APPLICANTS_SCHEMA[column] for column in column_order]),
    )
    return profile_columns(applicants(store).read())


def append_skip_existing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Append only the posts not yet in the table, regardless of their order, and return them with their batch id."""
    store = open_applicants_store(spark, data_dir, out_dir)
    return append_new_posts(
        read_table(spark, data_dir, "raw_records"),
        store,
        trace=("batch_id",),
        strict=strict,
    )


def upsert_latest_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw records, and return the full table with the action applied to each post."""
    return upsert_latest(
        read_table(spark, data_dir, "raw_records"),
        open_applicants_store(spark, data_dir, out_dir),
    )


def strict_batch_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each batch of raw records atomically, and return the outcome of each."""
    return load_batches_strictly(
        read_table(spark, data_dir, "raw_records"),
        open_applicants_store(spark, data_dir, out_dir),
    )
