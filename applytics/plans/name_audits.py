"""Audit the quality of name standardization and suggest improvements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from applytics.functions.measures import is_valid_name, percent
from applytics.functions.similarity import similarity
from applytics.functions.text import trim
from applytics.operators import replies, running
from applytics.operators.fuzzy import cutoff_for_kind
from applytics.operators.joins import lookup
from applytics.operators.naming import (
    CUTOFFS,
    NameRules,
    Standardizer,
    read_canonical_names,
    count_spellings,
)
from applytics.plans.names import with_post_counts
from applytics.schemas import NAME_KINDS, STANDARD_COLUMNS, TABLE_SCHEMAS
from applytics.session import task_count
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table

CANDIDATE_CUTOFF_PCTS = tuple(range(84, 100, 2))


def canon_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the canonical names that the standardizer alters, and count the affected posts."""
    standardizer = Standardizer.read(spark, data_dir)
    resolved = standardizer.resolve(
        standardizer.names.withColumnRenamed("name", "spelling")
    )
    altered = resolved.filter("standard != spelling").selectExpr(
        "kind", "spelling AS name", "standard AS result"
    )
    canonical = standardizer.names.selectExpr(
        "kind", "name AS result", "true AS is_other_canonical"
    )
    flagged = altered.join(canonical, ["kind", "result"], "left").fillna(
        False, ["is_other_canonical"]
    )
    return with_post_counts(flagged, read_table(spark, data_dir, "applicants"))


def model_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model-generated university name differs from the name the poster entered."""
    pairs = materialize(
        read_table(spark, data_dir, "applicants")
        .groupBy(
            trim("llm_generated_university").alias("model_name"),
            trim("university").alias("typed"),
        )
        .count()
        .filter(is_valid_name("model_name") & is_valid_name("typed"))
    )
    model_name = lower("model_name")
    raw_name = lower("typed")
    lengths = length(model_name), length(raw_name)
    # Similarity is computed outside the JVM, so only score unequal names of similar length.
    needs_scoring = (model_name != raw_name) & (
        2 * least(*lengths) / sum(lengths) >= CUTOFFS["university"]
    )
    is_close = similarity(model_name, raw_name, CUTOFFS["university"]).isNotNull()
    preclassified = pairs.filter(~needs_scoring).withColumn(
        "likeness", when(model_name == raw_name, "same").otherwise("far")
    )
    to_score = pairs.filter(needs_scoring).repartition(
        task_count(spark), xxhash64("model_name", "typed")
    )
    far_sort_key = when(col("likeness") == "far", struct(-col("count"), "typed"))
    return (
        preclassified.union(
            to_score.withColumn("likeness", when(is_close, "close").otherwise("far"))
        )
        .groupBy("model_name")
        .agg(
            F.sum("count").alias("n_posts"),
            *(
                expr(f"sum(if(likeness = '{category}', count, 0)) AS n_{category}")
                for category in ("same", "close", "far")
            ),
            min_by("typed", far_sort_key).alias("top_far_university"),
        )
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of renamed posts per standardized university, for manual review.

    The sample takes the posts with the smallest id hashes. Spark applies the rank limit in every task before
    the shuffle, so even a very common university shuffles only ``size`` rows per task.
    """
    posts = read_table(spark, data_dir, "applicants").withColumnRenamed(
        "llm_generated_university", "model_name"
    )
    renamed = posts.filter(
        is_valid_name("model_name") & (col("model_name") != col("university"))
    )
    sample_window = Window.partitionBy("model_name").orderBy(
        xxhash64(lit(seed), "p_id"), "p_id"
    )
    sampled = renamed.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= size
    )
    counts = renamed.groupBy("model_name").agg(count("*").alias("n_renamed"))
    return sampled.join(counts, "model_name").select(
        "model_name", "draw_no", "n_renamed", "p_id", "university"
    )


def fuzzy_cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fuzzy matches at each similarity cutoff, and how many agree with the manual labels.

    The best match does not depend on the cutoff, so a single search at the lowest cutoff covers all of them.
    """
    standardizer = Standardizer.read(
        spark,
        data_dir,
        cutoffs=dict.fromkeys(NAME_KINDS, min(CANDIDATE_CUTOFF_PCTS) / 100),
    )
    split_labels = standardizer.rules.with_split(
        read_table(spark, data_dir, "name_labels")
    )
    stack_args = ", ".join(f"'{kind}', {kind}, true_{kind}" for kind in NAME_KINDS)
    unpivoted = split_labels.selectExpr(
        f"stack(2, {stack_args}) AS (kind, piece, label)"
    ).filter(col("label").isNotNull())
    label_counts = materialize(
        unpivoted.groupBy("kind", trim("piece").alias("spelling"), "label").count()
    )
    resolved = materialize(
        standardizer.resolve(label_counts.select("kind", "spelling").distinct())
    )
    exploded_cutoffs = explode(lit(list(CANDIDATE_CUTOFF_PCTS))).alias("cutoff_pct")
    trials = lookup(
        label_counts, resolved, ["kind", "spelling"], spread_by="label"
    ).select("*", exploded_cutoffs)
    cutoff_grid = (
        spark.tvf.explode(lit(list(NAME_KINDS)))
        .toDF("kind")
        .select("kind", exploded_cutoffs)
    )

    has_match = col("method") == "fuzzy"
    is_fuzzy = has_match & (col("similarity") >= col("cutoff_pct") / 100)
    is_correct = when(has_match & ~is_fuzzy, col("tidy")).otherwise(
        col("standard")
    ) == col("label")
    conditions = {
        "n_labels": lit(True),
        "n_fuzzy": is_fuzzy,
        "n_fuzzy_right": is_fuzzy & is_correct,
        "n_right": is_correct,
    }
    return (
        trials.unionByName(cutoff_grid, allowMissingColumns=True)
        .groupBy("kind", "cutoff_pct")
        .agg(
            *(
                zeroifnull(F.sum(when(condition, col("count")))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def mine_fixes(
    posts: DataFrame,
    names: DataFrame,
    rules: DataFrame,
    min_votes: int = 3,
    min_pct: int = 80,
) -> DataFrame:
    """Mine and materialize fixes from the model-generated names, skipping spellings that the lists or rules cover."""
    names = materialize(names)
    rename_structs = (
        struct(
            lit(kind).alias("kind"),
            trim(kind).alias("pattern"),
            trim(column).alias("replacement"),
        )
        for kind, column in STANDARD_COLUMNS.items()
    )
    renames = posts.select(inline(array(*rename_structs)))
    rename_counts = (
        renames.filter("pattern != ''")
        .groupBy("kind", "pattern", "replacement")
        .count()
    )
    valid_replacements = names.toDF("kind", "replacement")
    votes = lookup(
        rename_counts,
        valid_replacements,
        ["kind", "replacement"],
        spread_by="pattern",
        how="left_semi",
    )
    known_patterns = names.toDF("kind", "pattern").union(
        NameRules(rules).fixes().select("kind", "pattern")
    )
    return materialize(
        votes.groupBy("kind", "pattern")
        .agg(
            max_by("replacement", struct("count", "replacement")).alias("replacement"),
            F.max("count").alias("n_votes"),
            F.sum("count").alias("n_all"),
        )
        .filter(
            (col("n_votes") >= min_votes)
            & (100 * col("n_votes") >= min_pct * col("n_all"))
        )
        .join(known_patterns, ["kind", "pattern"], "left_anti")
        .withColumn("kind", concat("kind", lit("_fix")))
    )


def fixes_to_rules(fixes: DataFrame, after: DataFrame) -> DataFrame:
    """Convert fixes to the ``name_rules`` schema, with ids in kind and pattern order following those in ``after``."""
    first_id = (after.agg(F.max("rule_id")).first()[0] or 0) + 1
    numbered = running.with_running_aggregates(
        fixes, [], ["kind", "pattern"], place=running.total(lit(1))
    )
    return numbered.withColumn("rule_id", col("place") + first_id).select(
        *TABLE_SCHEMAS["name_rules"].names
    )


def mine_fix_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_votes: int = 3,
    min_pct: int = 80,
) -> DataFrame:
    """Propose literal fix rules for the spellings that the model has renamed consistently.

    They are written to ``proposed_rules`` with the ``name_rules`` schema, numbered after the existing rules.
    """
    posts = read_table(spark, data_dir, "applicants")
    rules = read_table(spark, data_dir, "name_rules")
    proposals = mine_fixes(
        posts, read_canonical_names(spark, data_dir), rules, min_votes, min_pct
    )
    Store(spark, out_dir).commit(
        Replace("proposed_rules", fixes_to_rules(proposals, after=rules))
    )
    return proposals


def name_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spellings and posts that each abbreviation and fix is applied to, to find unused and shadowed rules."""
    rules = read_table(spark, data_dir, "name_rules")
    usage_counts = (
        NameRules(rules)
        .corrected(count_spellings(read_table(spark, data_dir, "applicants")))
        .select(
            "n_posts",
            explode(array_compact(array("abbreviation_id", "fix_id"))).alias("rule_id"),
        )
        .groupBy("rule_id")
        .agg(count("*").alias("n_spellings"), F.sum("n_posts").alias("n_posts"))
    )
    applicable_rules = rules.filter(
        col("kind").isin("abbreviation", "program_fix", "university_fix")
    )
    return applicable_rules.join(usage_counts, "rule_id", "left").fillna(
        0, ["n_spellings", "n_posts"]
    )


def unmatched_name_backlog(
    spark: SparkSession, data_dir: str, near_miss: float = 0.8
) -> DataFrame:
    """List names with no canonical match, with post counts and any near miss, to help extend the lists and rules."""
    standardizer = Standardizer.read(
        spark, data_dir, cutoffs=dict.fromkeys(NAME_KINDS, near_miss)
    )
    resolved = standardizer.resolve(
        count_spellings(read_table(spark, data_dir, "applicants"))
    )
    is_matched = (col("method") == "exact") | (
        zeroifnull("similarity") >= cutoff_for_kind(CUTOFFS)
    )
    return (
        resolved.filter(~is_matched & is_valid_name("tidy"))
        .groupBy("kind", col("tidy").alias("name"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n_posts").alias("n_posts"),
            F.max(when(col("method") == "fuzzy", col("standard"))).alias("near_miss"),
            F.max("similarity").alias("similarity"),
        )
    )


def model_vs_rules_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and rule accuracy on the labelled texts sent to the model, to see if it justifies its cost.

    Per name kind and ``source``, each label is counted in one of ``n_unasked`` (its text was never sent to the model),
    ``n_unusable`` (the latest reply contains no names), ``n_wrong`` and ``n_right``. ``pct_right`` is computed over
    the last three, so both sources are evaluated on the same labels and unusable replies count against the model.
    """
    standardizer = Standardizer.read(spark, data_dir)
    labels = read_table(spark, data_dir, "name_labels")
    latest_replies = replies.get_latest_replies(
        read_table(spark, data_dir, "model_replies")
    ).withColumn("is_asked", lit(True))
    parsed_replies = replies.with_parsed_answer(
        labels.select("program_text")
        .distinct()
        .join(latest_replies, "program_text", "left")
    )
    predictions = materialize(
        standardizer.rules.with_split(parsed_replies)
        .withColumns({"model": col("answer"), "rules": struct(*NAME_KINDS)})
        .unpivot(["program_text", "is_asked"], ["model", "rules"], "source", "names")
    )
    standardized = materialize(
        standardizer.standardize(
            predictions.select("*", "names.*").drop("names"), "program_text"
        )
    )
    outcome_columns = {
        kind: expr(
            f"""CASE WHEN true_{kind} IS NULL THEN NULL WHEN is_asked IS NULL THEN 'unasked'
                     WHEN {kind} IS NULL THEN 'unusable' WHEN std_{kind} = true_{kind} THEN 'right' ELSE 'wrong' END"""
        )
        for kind in NAME_KINDS
    }
    counts = (
        count_if(col("verdict") == outcome).alias(f"n_{outcome}")
        for outcome in ("unasked", "unusable", "wrong", "right")
    )
    return (
        lookup(
            labels, standardized, ["program_text"], spread_by="label_id", how="inner"
        )
        .withColumns(outcome_columns)
        .unpivot("source", list(NAME_KINDS), "kind", "verdict")
        .groupBy("kind", "source")
        .agg(count("verdict").alias("n_labels"), *counts)
        .withColumn("n_asked", col("n_labels") - col("n_unasked"))
        .withColumn("pct_right", percent("n_right", "n_asked"))
        .drop("n_asked")
    )
