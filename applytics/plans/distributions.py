"""Score and name distributions: exact ranks and quartiles, and approximations from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from applytics.functions.measures import (
    SCORE_LIMITS,
    unpivot_scores,
    is_accepted,
    is_valid_name,
    year_added,
)
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.schemas import NAME_KINDS
from applytics.sources.scratch import materialize
from applytics.sources.tables import read_table

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def with_cumulative_counts(
    histogram: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``n_below`` (count of smaller values in the group) and ``n_all`` (group total) to a histogram of counts ``n``."""
    return running.with_running_aggregates(
        histogram,
        group_columns,
        [value_column],
        n_below=running.total("n"),
        n_all=running.group_total("n"),
    )


def accepted_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of accepted applicants' scores per university and degree.

    Quartiles are interpolated from a cumulative histogram, so a group's values are never collected in a single task.
    """

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("n_below") <= rank, col("value")))

    def quantile(fraction: float) -> Column:
        rank = fraction * (col("n_all") - 1)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    group_columns = ("university", "degree", "score")
    histogram = (
        read_table(spark, data_dir, "applicants")
        .filter(is_accepted() & is_valid_name("llm_generated_university"))
        .select(
            col("llm_generated_university").alias("university"),
            "degree",
            unpivot_scores(),
        )
        .filter(col("value").isNotNull())
        .groupBy(*group_columns, "value")
        .agg(count("*").alias("n"))
    )
    quartiles = (quantile(fraction).alias(name) for name, fraction in QUARTILES.items())
    return (
        with_cumulative_counts(histogram, group_columns, "value")
        .groupBy(*group_columns)
        .agg(F.sum("n").alias("n_scores"), *quartiles)
    )


def gpa_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's GPA percentile rank among accepted applicants for the same university and degree."""
    group_columns = ["university", "degree"]
    posts = read_table(spark, data_dir, "applicants").dropna(subset=group_columns)
    valid_gpa_posts = posts.filter(
        (col("gpa") > 0) & (col("gpa") <= SCORE_LIMITS["gpa"])
    )
    histogram = valid_gpa_posts.groupBy(*group_columns, "gpa").agg(
        count_if(is_accepted()).alias("n")
    )
    gpa_ranks = materialize(
        with_cumulative_counts(histogram, group_columns, "gpa").drop("n")
    )
    return lookup(
        valid_gpa_posts, gpa_ranks, [*group_columns, "gpa"], spread_by="p_id"
    ).select(
        "p_id",
        col("n_all").alias("n_peers"),
        "n_below",
        try_divide("n_below", "n_all").alias("share_below"),
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each score per term, with relative rank error ``rank_error``."""
    percentiles = percentile_approx(
        "value", list(DECILES.values()), round(1 / rank_error)
    )
    return (
        read_table(spark, data_dir, "applicants")
        .select("term", unpivot_scores())
        .filter(col("value").isNotNull())
        .groupBy("term", "score")
        .agg(
            count("*").alias("n_scores"),
            *(percentiles[index].alias(name) for index, name in enumerate(DECILES)),
        )
    )


def approx_distinct_names(
    spark: SparkSession, data_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Estimate yearly and cumulative distinct name counts, to size the standardization workload and its cache.

    Theta sketches retain the smallest ``2 ** sketch_bits`` hashes, so they can be merged across years and
    depend only on the set of names. At the default size, the standard error is 0.8%.
    """

    def build_sketch(*columns: str) -> Column:
        return theta_sketch_agg(xxhash64(*columns), sketch_bits)

    yearly_stats = (
        read_table(spark, data_dir, "applicants")
        .dropna(subset=["date_added", *NAME_KINDS])
        .groupBy(year_added())
        .agg(
            count("*").alias("n_posts"),
            theta_sketch_estimate(build_sketch("university")).alias("n_universities"),
            theta_sketch_estimate(build_sketch("program")).alias("n_programs"),
            build_sketch(*NAME_KINDS).alias("pairs"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_sketch = theta_union_agg("pairs", sketch_bits).over(
        Window.orderBy("year_added")
    )
    estimates = {
        "n_pairs": theta_sketch_estimate("pairs"),
        "n_pairs_so_far": theta_sketch_estimate(cumulative_sketch),
    }
    return yearly_stats.withColumns(estimates).drop("pairs")


def frequent_name_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the (program, university) pairs that account for at least ``min_share`` of the posts.

    A fixed-size frequent-items sketch selects the candidates, and a second scan counts only those.
    The long tail of rare pairs is never shuffled.
    """
    pairs = read_table(spark, data_dir, "applicants").select(*NAME_KINDS).dropna()
    hashed_pairs = pairs.withColumn("pair", xxhash64(*NAME_KINDS))
    candidates = hashed_pairs.freqItems(["pair"], min_share / 2).select(
        explode("pair_freqItems").alias("candidate")
    )
    # Non-candidate pairs are grouped under a null key, so the same scan also yields the total.
    # The broadcast and the unpartitioned window are bounded by the sketch size of 2 / min_share rows.
    pair_counts = (
        hashed_pairs.join(
            broadcast(candidates), col("pair") == col("candidate"), "left"
        )
        .groupBy(
            *(
                when(col("candidate").isNotNull(), col(column)).alias(column)
                for column in NAME_KINDS
            )
        )
        .agg(count("*").alias("n_estimated"))
        .withColumn(
            "share",
            col("n_estimated") / F.sum("n_estimated").over(Window.partitionBy()),
        )
    )
    return pair_counts.filter(
        col("program").isNotNull() & (col("share") >= min_share)
    ).drop("share")
