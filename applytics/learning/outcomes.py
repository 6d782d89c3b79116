"""Models that predict a post's admission decision or GPA from its other columns.

A linear model is fitted on the scores and low-cardinality categories. University and program have too many
distinct values for that, so each name gets an *effect* instead: the mean residual of its posts, shrunk towards
zero for small samples. Effects take one aggregation to fit and one join to apply, regardless of cardinality.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    lower,
    when,
    zeroifnull,
)

from applytics.functions.measures import SCORE_LIMITS, is_accepted
from applytics.functions.text import trim
from applytics.operators.joins import lookup
from applytics.schemas import NAME_KINDS
from applytics.sources.scratch import new_folder_path
from applytics.sources.tables import read_table

SCORING_START_DATE = "2026-01-01"

# Values to one-hot encode for each categorical column; all others form the baseline.
_CATEGORIES = {
    "degree": ("PhD", "Masters"),
    "us_or_international": ("American", "International"),
    "status": ("Accepted", "Rejected"),
}

# (minimum, typical, maximum) for each scale that a score is reported on. Users enter both section
# scores and totals in "gre". A value outside every scale is treated as missing.
_SCALES = {
    "gpa": [(1.0, 3.5, 4.0)],
    "gre": [(130, 160, 170), (260, 320, 340)],
    "gre_v": [(130, 155, 170)],
    "gre_aw": [(0.5, 4.0, 6.0)],
}


@dataclass(frozen=True)
class TargetSpec:
    """A model's target type and its input columns, excluding university and program.

    ``shrinkage`` is the total sample weight at which a name gets half of its observed effect.
    """

    is_chance: bool
    inputs: tuple[str, ...]
    shrinkage: float


ACCEPTANCE_TARGET = TargetSpec(
    True,
    ("gpa", "gre", "gre_v", "gre_aw", "degree", "us_or_international"),
    shrinkage=8.0,
)
GPA_TARGET = TargetSpec(
    False,
    ("gre", "gre_v", "gre_aw", "degree", "status", "us_or_international"),
    shrinkage=25.0,
)


def train_model(train_df: DataFrame, target: TargetSpec, path: str) -> None:
    """Fit a model that predicts ``label`` and save it to the new directory ``path``. Requires at least one row."""
    features = _build_features(target)
    keys = _name_keys()
    estimator = (
        LogisticRegression(regParam=1e-3, tol=1e-4)
        if target.is_chance
        else LinearRegression(regParam=1e-3)
    )
    model = estimator.fit(
        train_df.select("label", array_to_vector(array(*features)).alias("features"))
    )
    model.save(f"{path}/linear")

    fitted = col("fitted")
    weight = fitted * (1 - fitted) if target.is_chance else lit(1.0)
    effects_df = (
        train_df.withColumns(
            {**keys, "fitted": _margin_to_prediction(target, _margin(model, features))}
        )
        .select(
            *keys, (col("label") - fitted).alias("residual"), weight.alias("weight")
        )
        .unpivot(["residual", "weight"], list(keys), "kind", "name")
        .groupBy("kind", "name")
        .agg((F.sum("residual") / (F.sum("weight") + target.shrinkage)).alias("effect"))
    )
    effects_df.write.parquet(f"{path}/name_effects")


def estimate(posts_df: DataFrame, target: TargetSpec, path: str) -> DataFrame:
    """Add an ``estimate`` column using the model saved at ``path``. Unseen names have zero effect."""
    model = (
        LogisticRegressionModel if target.is_chance else LinearRegressionModel
    ).load(f"{path}/linear")
    effects_df = posts_df.sparkSession.read.schema(
        "kind string, name string, effect double"
    ).parquet(f"{path}/name_effects")
    scored_df = posts_df.withColumns(_name_keys())
    margin = _margin(model, _build_features(target))
    for key in _name_keys():
        key_effects_df = effects_df.filter(col("kind") == key).selectExpr(
            f"name AS {key}", f"effect AS {key}_effect"
        )
        scored_df = lookup(scored_df, key_effects_df, [key], spread_by="p_id")
        margin += zeroifnull(f"{key}_effect")
    return scored_df.select(
        *posts_df.columns, _margin_to_prediction(target, margin).alias("estimate")
    )


def with_acceptance_probability(
    posts_df: DataFrame,
    out_dir: str | None = None,
    first_scored_day: str = SCORING_START_DATE,
) -> DataFrame:
    """Return the posts from ``first_scored_day`` onward, with ``p_accept`` from a model of earlier decisions."""
    in_scoring_period = col("date_added") >= lit(first_scored_day).cast("date")
    train_df = posts_df.filter(~in_scoring_period & _is_decided())
    if train_df.isEmpty():
        return posts_df.filter(in_scoring_period).withColumn("p_accept", lit(0.5))
    path = new_folder_path(posts_df.sparkSession, "acceptance-model", out_dir)
    train_model(
        train_df.withColumn("label", is_accepted().cast("double")),
        ACCEPTANCE_TARGET,
        path,
    )
    return estimate(
        posts_df.filter(in_scoring_period), ACCEPTANCE_TARGET, path
    ).withColumnRenamed("estimate", "p_accept")


def with_estimated_gpa(
    posts_df: DataFrame,
    out_dir: str | None = None,
    first_scored_day: str = SCORING_START_DATE,
) -> DataFrame:
    """Add ``usable_gpa``, and ``estimated_gpa`` from a model trained on posts before ``first_scored_day``."""
    gpa, max_gpa = col("gpa"), SCORE_LIMITS["gpa"]
    posts_df = posts_df.withColumn(
        "usable_gpa", when((gpa > 0) & (gpa <= max_gpa), gpa)
    )
    in_training_period = col("date_added") < lit(first_scored_day).cast("date")
    train_df = posts_df.filter(in_training_period & col("usable_gpa").isNotNull())
    if train_df.isEmpty():
        return posts_df.withColumn("estimated_gpa", lit(None).cast("double"))
    path = new_folder_path(posts_df.sparkSession, "gpa-model", out_dir)
    train_model(train_df.withColumnRenamed("usable_gpa", "label"), GPA_TARGET, path)
    clamped_gpa = least(greatest("estimate", lit(0.0)), lit(max_gpa))
    return estimate(posts_df, GPA_TARGET, path).select(
        *posts_df.columns, clamped_gpa.alias("estimated_gpa")
    )


def acceptance_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_day: str = SCORING_START_DATE,
) -> DataFrame:
    """Train an acceptance model on earlier decisions and score the posts from ``first_scored_day`` onward."""
    scored_df = with_acceptance_probability(
        read_table(spark, data_dir, "applicants"), out_dir, first_scored_day
    )
    return scored_df.select("p_id", "p_accept")


def estimate_missing_gpa(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_day: str = SCORING_START_DATE,
) -> DataFrame:
    """Estimate each post's GPA from its other columns, to assess bias in the reported means.

    Posts from ``first_scored_day`` onward are held out of training, so their usable GPAs serve as a test set.
    """
    estimated_df = with_estimated_gpa(
        read_table(spark, data_dir, "applicants"), out_dir, first_scored_day
    )
    return estimated_df.select("p_id", "usable_gpa", "estimated_gpa")


def acceptance_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed acceptance rates on held-out decisions, in probability bins of width 0.1."""
    probability_bin = least(floor(col("p_accept") * 10), lit(9))
    return (
        with_acceptance_probability(read_table(spark, data_dir, "applicants"), out_dir)
        .filter(_is_decided())
        .groupBy((probability_bin / 10).alias("chance_from"))
        .agg(
            count("*").alias("n_decided"),
            avg("p_accept").alias("avg_p_accept"),
            avg(is_accepted().cast("double")).alias("share_accepted"),
        )
    )


def gpa_reporting_bias(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the mean reported GPA with the mean after imputing missing values, by degree and status."""
    return (
        with_estimated_gpa(read_table(spark, data_dir, "applicants"), out_dir)
        .groupBy("degree", "status")
        .agg(
            count("*").alias("n_entries"),
            count("usable_gpa").alias("n_reported"),
            avg("usable_gpa").alias("avg_reported"),
            avg(coalesce("usable_gpa", "estimated_gpa")).alias("avg_completed"),
        )
        .withColumn("bias", col("avg_reported") - col("avg_completed"))
    )


def _is_decided() -> Column:
    return col("status").isin("Accepted", "Rejected")


@cache
def _build_features(target: TargetSpec) -> list[Column]:
    features = []
    for name in target.inputs:
        column = col(name)
        features += [when(column == value, 1.0) for value in _CATEGORIES.get(name, ())]
        for minimum, typical, maximum in _SCALES.get(name, ()):
            in_range = column.between(minimum, maximum)
            features += [when(in_range, 1.0), when(in_range, column - typical)]
    return [feature.otherwise(0.0) for feature in features]


def _name_keys() -> dict[str, Column]:
    return {f"{kind}_key": lower(trim(kind)) for kind in NAME_KINDS}


def _margin(
    model: LinearRegressionModel | LogisticRegressionModel, features: list[Column]
) -> Column:
    """Compute the linear predictor as a column expression, which avoids building a vector per row."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))


def _margin_to_prediction(target: TargetSpec, margin: Column) -> Column:
    return 1 / (1 + exp(-margin)) if target.is_chance else margin
