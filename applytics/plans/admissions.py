"""Admissions reports that extend the scorecard questions to every term, school, program and year."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    row_number,
    substring_index,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from applytics.functions.measures import (
    entry_count_aggs,
    is_accepted,
    is_valid_name,
    pct_accepted,
    percent,
    score_or_null,
    year_added,
)
from applytics.operators.joins import substring_join
from applytics.operators.naming import Standardizer
from applytics.operators.scorecard import DEFAULT_QUESTIONS
from applytics.schemas import NAME_KINDS, SCORES, STANDARD_COLUMNS
from applytics.sources.tables import read_table

GPA_BAND_EDGES = (3.0, 3.25, 3.5, 3.75, 4.0)


def term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entry counts, acceptance rate and mean GPAs for each term."""
    per_term = (
        read_table(spark, data_dir, "applicants")
        .groupBy("term")
        .agg(
            *entry_count_aggs(),
            avg(
                when(col("us_or_international") == "American", score_or_null("gpa"))
            ).alias("avg_gpa_american"),
            avg(when(is_accepted(), score_or_null("gpa"))).alias("avg_gpa_accepted"),
        )
    )
    return per_term.select(
        "term",
        "n_entries",
        "n_accepted",
        pct_accepted(),
        "avg_gpa_american",
        "avg_gpa_accepted",
    )


def origin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare American, international and other applicants by share and acceptance rate, per term and degree."""
    posts = read_table(spark, data_dir, "applicants").withColumnRenamed(
        "us_or_international", "origin"
    )
    return (
        posts.filter(col("origin").isNotNull())
        .groupBy("term", "degree", "origin")
        .agg(*entry_count_aggs())
        .withColumn(
            "n_group", F.sum("n_entries").over(Window.partitionBy("term", "degree"))
        )
        .withColumn("pct_of_group", percent("n_entries", "n_group"))
        .select("term", "degree", "origin", "n_entries", "pct_of_group", pct_accepted())
    )


def score_means_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four mean scores for every combination of term, degree and status, with all subtotals.

    The cube runs on pre-aggregated sums and counts to avoid expanding every post into eight grouping sets.
    """
    dimensions = ("term", "degree", "status")
    preaggregated_df = (
        read_table(spark, data_dir, "applicants")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_posts"),
            *(F.sum(score_or_null(score)).alias(f"sum_{score}") for score in SCORES),
            *(count(score_or_null(score)).alias(f"n_{score}") for score in SCORES),
        )
    )
    cube = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totals_over"),
        F.sum("n_posts").alias("n_entries"),
        *(
            try_divide(F.sum(f"sum_{score}"), F.sum(f"n_{score}")).alias(f"avg_{score}")
            for score in SCORES
        ),
    )
    return cube.select(
        "totals_over", *dimensions, "n_entries", *(f"avg_{score}" for score in SCORES)
    )


def school_program_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and acceptances per university, program and degree, with spelling variants merged."""
    standardized_df = Standardizer.read(spark, data_dir).standardize(
        read_table(spark, data_dir, "applicants"), "p_id"
    )
    group_columns = ("std_university", "std_program", "degree")
    avg_gpa_accepted = avg(when(is_accepted(), score_or_null("gpa"))).alias(
        "avg_gpa_accepted"
    )
    aggregated_df = standardized_df.groupBy(*group_columns).agg(
        *entry_count_aggs(), avg_gpa_accepted
    )
    return aggregated_df.select(
        *group_columns, "n_entries", "n_accepted", pct_accepted(), "avg_gpa_accepted"
    )


def watchlist_acceptances(
    spark: SparkSession, data_dir: str, program: str = DEFAULT_QUESTIONS.program
) -> DataFrame:
    """Count the program's PhD acceptances per watch list and year, using both raw and standardized names."""
    name_variants = {"raw": NAME_KINDS, "standard": tuple(STANDARD_COLUMNS.values())}
    school_columns = (
        when(col(program_column).contains(program), col(school_column)).alias(variant)
        for variant, (program_column, school_column) in name_variants.items()
    )
    per_school = (
        read_table(spark, data_dir, "applicants")
        .filter(
            is_accepted() & (col("degree") == "PhD") & col("date_added").isNotNull()
        )
        .select(year_added(), *school_columns)
        .unpivot("year_added", list(name_variants), "side", "school")
        .filter(col("school").isNotNull())
        .groupBy("school", "year_added")
        .agg(
            *(
                count_if(col("side") == variant).alias(f"n_{variant}")
                for variant in name_variants
            )
        )
    )
    fragments = (
        read_table(spark, data_dir, "watch_lists")
        .select("list_name", "fragment")
        .distinct()
    )
    matched_df = (
        substring_join(per_school, "school", fragments).drop("fragment").distinct()
    )
    return matched_df.groupBy("list_name", "year_added").agg(
        *(F.sum(f"n_{variant}").alias(f"n_{variant}") for variant in name_variants)
    )


def top_schools_per_program(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the universities with the most acceptances for each standardized program and degree."""
    rank_window = Window.partitionBy("program", "degree").orderBy(
        desc("n_accepted"), desc("n_entries"), "university"
    )
    return (
        read_table(spark, data_dir, "applicants")
        .withColumns({kind: col(column) for kind, column in STANDARD_COLUMNS.items()})
        .filter(is_valid_name("program") & is_valid_name("university"))
        .groupBy("program", "degree", "university")
        .agg(*entry_count_aggs())
        .filter("n_accepted > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("program", "degree", "place", "university", "n_accepted", "n_entries")
    )


def acceptance_by_gpa_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate per degree and GPA band."""
    gpa = col("gpa")
    min_edge = GPA_BAND_EDGES[0]
    max_edge = GPA_BAND_EDGES[-1]
    band = when(score_or_null("gpa").isNull(), "not_reported").when(
        gpa > max_edge, f"over_{max_edge}"
    )
    for high, low in pairwise(reversed(GPA_BAND_EDGES)):
        band = band.when(gpa >= low, f"{low}_{high}")
    banded_df = read_table(spark, data_dir, "applicants").withColumn(
        "gpa_band", band.otherwise(f"under_{min_edge}")
    )
    return (
        banded_df.groupBy("degree", "gpa_band")
        .agg(*entry_count_aggs())
        .select("*", pct_accepted())
    )


def decision_season_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly entry counts per term and decision status, with cumulative counts and shares."""
    term_status_window = Window.partitionBy("term", "status")
    return (
        read_table(spark, data_dir, "applicants")
        .filter(col("date_added").isNotNull())
        .groupBy("term", "status", trunc("date_added", "week").alias("week_start"))
        .agg(count("*").alias("n_entries"))
        .withColumn(
            "n_so_far",
            F.sum("n_entries").over(term_status_window.orderBy("week_start")),
        )
        .withColumn(
            "share_so_far",
            col("n_so_far") / F.sum("n_entries").over(term_status_window),
        )
    )


def year_over_year_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each university's entry count and acceptance rate with the same season of the previous year."""
    is_regular_term = col("term").rlike(r"\A(?:Fall|Spring|Summer|Winter) [0-9]{4}\z")
    per_term = (
        read_table(spark, data_dir, "applicants")
        .filter(is_regular_term & is_valid_name("llm_generated_university"))
        .groupBy(col("llm_generated_university").alias("university"), "term")
        .agg(*entry_count_aggs())
        .select(
            "university",
            substring_index("term", " ", 1).alias("season"),
            substring_index("term", " ", -1).cast("int").alias("term_year"),
            "n_entries",
            pct_accepted(),
        )
    )
    prev_year_window = (
        Window.partitionBy("university", "season")
        .orderBy("term_year")
        .rangeBetween(-1, -1)
    )
    return per_term.select(
        "*",
        zeroifnull(F.max("n_entries").over(prev_year_window)).alias("prev_entries"),
        F.max("pct_accepted").over(prev_year_window).alias("prev_pct_accepted"),
    )
