"""Data quality checks on the stored table, and an export that replaces sentinel values with nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from applytics.functions.measures import SCORE_LIMITS, year_added
from applytics.functions.text import SPACE
from applytics.operators.joins import lookup
from applytics.operators.scorecard import DEFAULT_QUESTIONS, Questions, scorecard
from applytics.schemas import APPLICANTS_SCHEMA, MISSING_SCORE, SCORES, MISSING_TEXT
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table

_SENTINELS = {StringType(): MISSING_TEXT, DoubleType(): MISSING_SCORE}
_DUPLICATE_KEY_COLUMNS = (
    "date_added",
    "program",
    "university",
    "degree",
    "term",
    "status",
    "us_or_international",
    "comments",
)


def replace_sentinels_with_nulls(posts: DataFrame) -> DataFrame:
    """Replace the sentinel values for missing text and missing scores with nulls."""
    sentinel_fields = (field for field in posts.schema if field.dataType in _SENTINELS)
    return posts.withColumns(
        {
            field.name: nullif(field.name, lit(_SENTINELS[field.dataType]))
            for field in sentinel_fields
        }
    )


def find_range_violations(
    posts: DataFrame, limits: Mapping[str, float] = SCORE_LIMITS
) -> DataFrame:
    """Return one row per score that exceeds its column's limit, or is negative and not the missing-score sentinel."""

    def check_range(score: str, limit: float) -> Column:
        value = col(score)

        def build_violation(side: str, bound: float) -> Column:
            return struct(lit(score), value, lit(side), lit(float(bound))).cast(
                "struct<score: string, value: double, side: string, bound: double>"
            )

        return when(value > limit, build_violation("high", limit)).when(
            (value < 0) & (value != MISSING_SCORE), build_violation("low", 0)
        )

    checked = posts.select(
        "p_id",
        inline(array(*(check_range(score, limit) for score, limit in limits.items()))),
    )
    return checked.filter(col("side").isNotNull())


def find_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Return posts that duplicate one with a smaller id, each with its group's ``first_p_id`` and ``n_copies``.

    Only dated posts with a score or a comment are compared, since posts with neither may match by chance.
    Posts are grouped by a SHA-256 hash of the compared columns to keep long comments out of the shuffle.
    """
    has_score_or_comment = (greatest(*SCORES) > 0) | ~col("comments").isin(
        "", MISSING_TEXT
    )
    # Adding zero normalizes -0.0 to 0.0.
    content = to_json(
        struct(
            *_DUPLICATE_KEY_COLUMNS,
            *((col(score) + 0).alias(score) for score in SCORES),
        )
    )
    candidates = posts.filter(col("date_added").isNotNull() & has_score_or_comment)
    digests = materialize(
        candidates.select("p_id", unhex(sha2(content, 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("p_id").alias("first_p_id"), count("*").alias("n_copies")
    )
    duplicates = lookup(
        digests,
        materialize(groups.filter("n_copies > 1")),
        ["digest"],
        spread_by="p_id",
        how="inner",
    )
    return duplicates.filter("p_id > first_p_id").drop("digest")


def score_range_violations(
    spark: SparkSession, data_dir: str, limits: Mapping[str, float] = SCORE_LIMITS
) -> DataFrame:
    """List every out-of-range score in the table, with the bound it violates."""
    return find_range_violations(read_table(spark, data_dir, "applicants"), limits)


def gre_scale_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down ``gre`` per year into section scores, totals and out-of-range values, whose mix distorts its mean."""
    gre = col("gre")
    scale = (
        when(gre.between(130, 170), "section")
        .when(gre.between(260, 340), "total")
        .when(gre > 340, "too_high")
        .otherwise("other")
    )
    return (
        read_table(spark, data_dir, "applicants")
        .filter(gre > 0)
        .groupBy(year_added(), scale.alias("scale"))
        .agg(count("*").alias("n_scores"), avg(gre).alias("avg_gre"))
        .withColumn(
            "share",
            col("n_scores") / F.sum("n_scores").over(Window.partitionBy("year_added")),
        )
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, sentinel, blank and populated values per year and column."""

    def count_missing_values(field: StructField) -> Column:
        value = col(field.name)
        zero = lit(0).cast("long")
        sentinel = _SENTINELS.get(field.dataType)
        is_text = field.dataType == StringType()
        return struct(
            lit(field.name).alias("column_name"),
            count_if(value.isNull()).alias("n_null"),
            (zero if sentinel is None else count_if(value == sentinel)).alias(
                "n_marker"
            ),
            (count_if(value.rlike(rf"\A{SPACE}*+\z")) if is_text else zero).alias(
                "n_blank"
            ),
        )

    yearly_counts = (
        read_table(spark, data_dir, "applicants")
        .groupBy(year_added())
        .agg(
            count("*").alias("n_rows"),
            array(*map(count_missing_values, APPLICANTS_SCHEMA.fields[1:])).alias(
                "columns"
            ),
        )
    )
    return (
        yearly_counts.select("*", inline("columns"))
        .select("year_added", "column_name", "n_rows", "n_null", "n_marker", "n_blank")
        .withColumn("n_present", expr("n_rows - n_null - n_marker - n_blank"))
    )


def double_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results posted under different ids, which inflate the counts."""
    return find_duplicate_posts(read_table(spark, data_dir, "applicants"))


def scorecard_without_dirt(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compare each scorecard metric with its value after removing duplicate posts and out-of-range scores."""
    posts = read_table(spark, data_dir, "applicants")
    valid_scores = {
        score: when(col(score) <= limit, col(score))
        for score, limit in SCORE_LIMITS.items()
    }
    cleaned = posts.join(
        materialize(find_duplicate_posts(posts).select("p_id")), "p_id", "left_anti"
    ).withColumns(valid_scores)
    cleaned_scorecard = scorecard(cleaned, questions).withColumnRenamed(
        "value", "value_without_dirt"
    )
    return scorecard(posts, questions).join(
        cleaned_scorecard, ["question_no", "metric"]
    )


def export_null_based_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the table for downstream tools, partitioned by year, with sentinel values replaced by nulls."""
    export_df = replace_sentinels_with_nulls(
        read_table(spark, data_dir, "applicants")
    ).select("*", year_added())
    store = Store(spark, out_dir)
    store.commit(Replace("export", export_df, partition_by="year_added"))
    return store.read("export")
