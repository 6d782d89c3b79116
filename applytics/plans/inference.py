"""Jobs that run inference with the name standardization model, and cache and parse its replies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when

from applytics.operators import replies, uploads
from applytics.operators.naming import NameRules
from applytics.schemas import NAME_KINDS
from applytics.sources.json_lists import payload_items
from applytics.sources.scratch import materialize, scratch_scope
from applytics.sources.store import Append, Replace, Store
from applytics.sources.tables import read_documents, read_table

TEXTS_PER_COMMIT = 1_000_000
RULES_NAMER = "rules"


def infer_names(
    texts: DataFrame,
    rules: NameRules,
    store: Store,
    naming_function: replies.NamingFunction | None = None,
    model_id: str = "",
    texts_per_commit: int = TEXTS_PER_COMMIT,
) -> DataFrame:
    """Add ``program``, ``university`` and ``source`` to rows with distinct ``program_text``.

    Only texts missing from the store's ``reply_cache`` are sent to the naming function, which defaults to the
    splitting rules. A single join finds the cache misses, which are written to ``reply_queue``, partitioned by
    ``instalment`` (the batch number). Each batch reads its own partition, then writes its replies back and appends
    them to the cache in one commit. An interrupted run therefore keeps its completed batches, and the queue shows
    what is still pending. Failed calls are not cached; those texts fall back to the rules and are retried next run.

    Cache entries are namespaced by ``model_id`` (the ``namer`` column), which defaults to the function's qualified
    name. Pass it explicitly if one function serves several models or versions.
    """
    model_id = _get_cache_key(naming_function, model_id)
    store.create("reply_cache", "namer string, program_text string, reply string")
    cached_replies = (
        store.read("reply_cache").filter(col("namer") == model_id).drop("namer")
    )
    lookup_results = materialize(texts.join(cached_replies, "program_text", "left"))
    cache_misses = lookup_results.filter("reply IS NULL")
    n_batches = math.ceil(cache_misses.count() / texts_per_commit)
    hash_bucket = pmod(F.hash("program_text"), max(1, n_batches))
    store.commit(
        Replace(
            "reply_queue",
            cache_misses.withColumn("instalment", hash_bucket),
            partition_by="instalment",
        )
    )

    for batch_no, path in store.partitions("reply_queue"):
        with scratch_scope():
            batch = store.read("reply_queue", [path]).drop("reply")
            results = (
                replies.ask(batch, naming_function)
                if naming_function
                else replies.with_rule_based_replies(batch, rules)
            )
            results = materialize(results)
            cache_entries = results.dropna(subset="reply").select(
                lit(model_id).alias("namer"), "program_text", "reply"
            )
            queue_update = Replace(
                "reply_queue", results, partition_by="instalment", partitions=[batch_no]
            )
            store.commit(queue_update, Append("reply_cache", cache_entries))
    results = lookup_results.dropna(subset="reply").unionByName(
        store.read("reply_queue").drop("instalment")
    )
    resolved_names = replies.with_resolved_names(results, rules).drop("reply")
    return (
        resolved_names
        if naming_function
        else resolved_names.withColumn("source", lit(RULES_NAMER))
    )


def infer_missing_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    naming_function: replies.NamingFunction | None = None,
    model_id: str = "",
) -> DataFrame:
    """Run a naming function once per uploaded text that has no reply yet, and cache the replies."""
    answered_texts = (
        read_table(spark, data_dir, "model_replies")
        .filter(col("reply").isNotNull())
        .select("program_text")
    )
    pending_texts = _count_uploaded_texts(spark, data_dir).join(
        answered_texts.distinct(), "program_text", "left_anti"
    )
    resolved_names = infer_names(
        pending_texts,
        NameRules.read(spark, data_dir),
        Store(spark, out_dir),
        naming_function,
        model_id,
    )
    return resolved_names.drop("source")


def split_program_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct text in ``model_replies`` into program and university using only the rules."""
    texts = (
        read_table(spark, data_dir, "model_replies")
        .groupBy("program_text")
        .agg(count("*").alias("n_requests"))
    )
    return NameRules.read(spark, data_dir).with_split(texts)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract program and university from each raw model reply, falling back to the splitting rules."""
    resolved_names = replies.with_resolved_names(
        read_table(spark, data_dir, "model_replies"), NameRules.read(spark, data_dir)
    )
    return resolved_names.select("reply_id", "source", *NAME_KINDS)


def reply_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts with conflicting model replies, and resolve each by majority vote."""
    votes = (
        replies.with_parsed_answer(read_table(spark, data_dir, "model_replies"))
        .groupBy("program_text", "answer.program", "answer.university")
        .agg(count("*").alias("n_votes"), F.max("reply_id").alias("latest"))
    )
    has_answer = col("program").isNotNull()
    text_stats = votes.groupBy("program_text").agg(
        F.sum("n_votes").alias("n_replies"),
        F.sum(when(has_answer, col("n_votes"))).alias("n_usable"),
        count("program").alias("n_answers"),
        F.max(when(has_answer, struct("n_votes", "latest", *NAME_KINDS))).alias(
            "winner"
        ),
    )
    conflicts = text_stats.filter("n_answers > 1")
    return conflicts.select(
        "*", "winner.program", "winner.university", "winner.n_votes"
    ).drop("winner")


def _get_cache_key(
    naming_function: replies.NamingFunction | None, model_id: str
) -> str:
    if naming_function is None:
        return RULES_NAMER
    qualified_name = getattr(naming_function, "__qualname__", "<lambda>")
    if not model_id and qualified_name.endswith("<lambda>"):
        raise ValueError("a naming function without a name of its own needs a namer")
    return f"function {model_id or f'{naming_function.__module__}.{qualified_name}'}"


def _count_uploaded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_items = payload_items(read_documents(spark, data_dir, "record_files")).filter(
        "row_no > 0 AND defect IS NULL"
    )
    return (
        uploads.with_lines(valid_items)
        .groupBy("program_text")
        .agg(count("*").alias("n_rows"))
    )
