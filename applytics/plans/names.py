"""Standardize the names in posts, and match their spellings to canonical names and to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    length,
    lower,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from applytics.functions.measures import is_valid_name
from applytics.functions.text import squeeze, trim
from applytics.operators import chains, clusters, fuzzy
from applytics.operators.joins import lookup
from applytics.operators.naming import (
    CUTOFFS,
    Standardizer,
    parse_canonical_names,
    read_canonical_names,
    count_spellings,
)
from applytics.operators.rows import first_per_key, last_per_key
from applytics.schemas import STANDARD_COLUMNS
from applytics.sources.name_lists import read_name_lists, write_name_lists
from applytics.sources.scratch import new_folder_path, materialize
from applytics.sources.store import Store
from applytics.sources.tables import applicants, open_applicants_store, read_table


def backfill(store: Store, standardizer: Standardizer) -> DataFrame:
    """Backfill missing standardized names in the store's ``applicants``, and return the rows that were missing one.

    Only partitions in which a name changes are rewritten.
    """
    table = applicants(store)
    standard_names = struct(*STANDARD_COLUMNS.values())
    missing_flags = {
        f"{kind}_filled": ~is_valid_name(column)
        for kind, column in STANDARD_COLUMNS.items()
    }
    existing = table.read()
    incomplete = existing.withColumns(missing_flags).filter(" OR ".join(missing_flags))
    incomplete = incomplete.withColumns(
        {"typed": struct(*STANDARD_COLUMNS), "old": standard_names}
    )
    # Null out the raw names that need no backfill to keep their spellings out of the fuzzy search.
    masked_columns = {
        kind: when(col(f"{kind}_filled"), col(kind)) for kind in STANDARD_COLUMNS
    }
    filled_columns = {
        column: when(col(f"{kind}_filled"), col(f"std_{kind}")).otherwise(col(column))
        for kind, column in STANDARD_COLUMNS.items()
    }
    restored_columns = {kind: col(f"typed.{kind}") for kind in STANDARD_COLUMNS}
    standardized = standardizer.standardize(
        incomplete.withColumns(masked_columns), "p_id"
    ).withColumns({**filled_columns, **restored_columns})
    updated = materialize(
        standardized.select(
            *existing.columns,
            *missing_flags,
            (standard_names != col("old")).alias("is_changed"),
        )
    )
    changed_ids = updated.filter("is_changed").select("p_id")
    store.commit(
        table.updating(
            greatest(*missing_flags.values()),
            updated.select(*existing.columns),
            changed_ids,
        )
    )
    return updated.select("p_id", *STANDARD_COLUMNS.values(), *missing_flags)


def with_post_counts(names: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``n_posts``, the number of posts that match each ``name`` exactly after trimming whitespace."""
    spelling_counts = count_spellings(posts).withColumnRenamed("spelling", "name")
    return names.join(spelling_counts, ["kind", "name"], "left").fillna(0, ["n_posts"])


def load_canon_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and read the text lists of canonical names, and count the posts that match each name exactly."""
    staging_dir = new_folder_path(spark, "name-lists")
    write_name_lists(read_table(spark, data_dir, "canon_lines"), staging_dir)
    return with_post_counts(
        parse_canonical_names(read_name_lists(spark, staging_dir)),
        read_table(spark, data_dir, "applicants"),
    )


def standardize_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each post's program: literal fixes, title case, then an exact or fuzzy canonical match."""
    return _standardize_post_names(spark, data_dir, "program")


def standardize_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each post's university: abbreviations, fixes, title case, then a canonical match."""
    return _standardize_post_names(spark, data_dir, "university")


def backfill_standard_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the standardized names missing from pulled or skipped rows, using their raw program and university."""
    standardizer = Standardizer.read(spark, data_dir, trust_canonical=True)
    return backfill(open_applicants_store(spark, data_dir, out_dir), standardizer)


def fuzzy_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all canonical names that meet the cutoff for each non-canonical spelling, to review ambiguous matches."""
    names = read_canonical_names(spark, data_dir)
    spellings = _non_canonical_spellings(
        count_spellings(read_table(spark, data_dir, "applicants")), names
    )
    rank_window = Window.partitionBy("kind", "text").orderBy(
        desc("similarity"), desc("name")
    )
    return (
        fuzzy.match_similar_names(spellings, names, CUTOFFS)
        .filter(col("name").isNotNull())
        .withColumn("candidate_no", row_number().over(rank_window))
        .selectExpr(
            "kind",
            "text AS spelling",
            "name AS candidate",
            "candidate_no",
            "similarity",
            "n_posts",
        )
    )


def fast_fuzzy_match(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """Match university spellings against a canonical list too large for an all-pairs comparison.

    Every match meets the similarity cutoff. Only names more than ``edits`` edits away can be missed.
    """
    names = read_canonical_names(spark, data_dir).filter(col("kind") == "university")
    spellings = materialize(
        _non_canonical_spellings(
            count_spellings(read_table(spark, data_dir, "applicants"), ["university"]),
            names,
        )
    )
    matches = fuzzy.match_by_rare_trigrams(
        spellings, names, CUTOFFS["university"], edits
    )
    best_matches = last_per_key(matches, ["kind", "text"], ["similarity", "name"])
    matched = spellings.join(best_matches, ["kind", "text"], "left")
    return matched.selectExpr(
        "text AS spelling", "n_posts", "name AS match_name", "similarity"
    )


def edit_distance_match(
    spark: SparkSession, data_dir: str, edit_pct: int = 14
) -> DataFrame:
    """Match university spellings to canonical names by edit distance, ignoring case."""
    spellings = _count_university_spellings(spark, data_dir, lower(trim("university")))
    spellings = materialize(
        spellings.selectExpr("'university' AS kind", "spelling AS text", "n_posts")
    )
    canonical = read_canonical_names(spark, data_dir).filter(
        col("kind") == "university"
    )
    names = materialize(
        canonical.groupBy("kind", lower("name").alias("name")).agg(
            F.max("name").alias("best_name")
        )
    )
    matches = lookup(
        fuzzy.match_within_edit_distance(spellings, names, edit_pct),
        names,
        ["kind", "name"],
        spread_by="text",
    )
    best_matches = last_per_key(
        matches.drop("name"), ["kind", "text"], [-col("distance"), "best_name"]
    )
    return spellings.join(best_matches, ["kind", "text"], "left").selectExpr(
        "text AS spelling", "n_posts", "best_name", "distance"
    )


def university_spelling_clusters(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Cluster university spellings into connected components linked by single typos, without a canonical list.

    Spellings shorter than ``min_length`` remain singletons, since one edit can turn one acronym into another.
    """
    spellings = _count_university_spellings(
        spark, data_dir, lower(squeeze("university"))
    )
    nodes = materialize(spellings.withColumn("node", monotonically_increasing_id()))
    members = clusters.with_connected_component(
        nodes, clusters.build_typo_edges(nodes.filter(length("spelling") >= min_length))
    )
    summaries = members.groupBy("component").agg(
        min_by("spelling", struct(-col("n_posts"), "spelling")).alias("cluster_name"),
        count("*").alias("cluster_spellings"),
        F.sum("n_posts").alias("cluster_posts"),
    )
    return lookup(
        members, materialize(summaries), ["component"], spread_by="node"
    ).drop("component", "node")


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively resolve each university's most frequent model rename into a stable alias map that reports cycles."""
    votes = (
        read_table(spark, data_dir, "applicants")
        .selectExpr("university AS name", "llm_generated_university AS target")
        .filter(is_valid_name("name") & is_valid_name("target"))
        .groupBy("name", "target")
        .count()
    )
    return chains.resolve_chains(
        first_per_key(votes, ["name"], [-col("count"), "target"]).drop("count")
    )


def _standardize_post_names(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    standardized = Standardizer.read(spark, data_dir).standardize(
        read_table(spark, data_dir, "applicants"), "p_id", [kind]
    )
    return standardized.select(
        "p_id", f"std_{kind}", col(f"{kind}_method").alias("method")
    )


def _non_canonical_spellings(spelling_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the spellings that are neither empty nor canonical, in a ``text`` column."""
    spellings = spelling_counts.filter(col("spelling") != "").withColumnRenamed(
        "spelling", "text"
    )
    return spellings.join(
        names.withColumnRenamed("name", "text"), ["kind", "text"], "left_anti"
    )


def _count_university_spellings(
    spark: SparkSession, data_dir: str, normalized: Column
) -> DataFrame:
    """Count posts per normalized spelling, pre-aggregating so that each raw value is normalized only once."""
    raw_counts = read_table(spark, data_dir, "applicants").groupBy("university").count()
    spelling_counts = raw_counts.groupBy(normalized.alias("spelling")).agg(
        F.sum("count").alias("n_posts")
    )
    return spelling_counts.filter(col("spelling") != "")
