"""Scorecard jobs for the eleven standard analysis questions, and the reports derived from them."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    substring_index,
    trunc,
    when,
)

from applytics.functions.measures import is_added_in_year, is_accepted
from applytics.operators import report
from applytics.operators.scorecard import (
    METRIC_KEY,
    DEFAULT_QUESTIONS,
    Questions,
    tallies_to_answers,
    scorecard,
    tallies,
    with_metric_value,
)
from applytics.schemas import NAME_KINDS, STANDARD_COLUMNS
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table

log = logging.getLogger(__name__)

REWORDED_QUESTIONS = (4, 6, 7, 8, 9)


def publish_report(
    posts: DataFrame, store: Store, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Overwrite ``report_text`` and ``report_html`` from one scan of the posts, and return the eleven report items."""
    report_items = materialize(
        report.build_report_items(tallies(posts, questions.metrics()), questions)
    )
    store.commit(
        Replace("report_text", report.render_plain_text(report_items), "text"),
        Replace("report_html", report.render_html_list(report_items), "text"),
    )
    return report_items


def publish_scorecard_if_valid(
    posts: DataFrame, store: Store, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Write and return ``scorecard_checks``. ``scorecard`` is overwritten only if every check passes."""
    checked_metrics = materialize(
        report.with_check_results(tallies(posts, questions.metrics()))
    )
    check_results = checked_metrics.select("metric", "value", "check_name", "passed")
    failed_metrics = [
        row.metric for row in check_results.filter("NOT passed").collect()
    ]
    if failed_metrics:
        log.warning(
            "the scorecard is not published, because these metrics fail their checks: %s",
            ", ".join(failed_metrics),
        )
        store.commit(Replace("scorecard_checks", check_results))
    else:
        store.commit(
            Replace("scorecard_checks", check_results),
            Replace("scorecard", tallies_to_answers(checked_metrics)),
        )
    return check_results


def analysis_scorecard(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compute the fourteen metrics that answer the eleven questions in a single scan of ``applicants``."""
    return scorecard(read_table(spark, data_dir, "applicants"), questions)


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    questions: Questions = DEFAULT_QUESTIONS,
) -> DataFrame:
    """Render the eleven answers as a numbered report, in plain text and as an HTML list."""
    return publish_report(
        read_table(spark, data_dir, "applicants"), Store(spark, out_dir), questions
    )


def scorecard_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    questions: Questions = DEFAULT_QUESTIONS,
) -> DataFrame:
    """Run null, sign and percent-format checks on the metrics, and publish the scorecard only if all pass."""
    return publish_scorecard_if_valid(
        read_table(spark, data_dir, "applicants"), Store(spark, out_dir), questions
    )


def scorecard_wording_diff(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compare five metrics under their legacy (looser) and current filters, to reconcile old reports."""
    metrics = [
        replace(metric, name=f"{version}:{metric.name}")
        for version in ("earlier", "final")
        for metric in replace(questions, earlier_wording=version == "earlier").metrics()
        if metric.question_no in REWORDED_QUESTIONS
    ]
    answers = tallies_to_answers(
        tallies(read_table(spark, data_dir, "applicants"), metrics)
    )
    return answers.groupBy(
        "question_no", substring_index("metric", ":", -1).alias("metric")
    ).agg(
        F.max(when(col("metric").startswith("earlier:"), col("value"))).alias(
            "earlier_value"
        ),
        F.max(when(col("metric").startswith("final:"), col("value"))).alias(
            "final_value"
        ),
    )


def scorecard_history(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compute the scorecard as of each month end from cumulative sums of monthly aggregates."""
    dated_posts = read_table(spark, data_dir, "applicants").filter(
        col("date_added").isNotNull()
    )
    monthly_totals = tallies(
        dated_posts.withColumn("month", trunc("date_added", "month")),
        questions.metrics(),
        ["month"],
    )
    metric_window = Window.partitionBy("metric").orderBy("month")
    months_valid = coalesce(
        months_between(lead("month").over(metric_window), "month").cast("int"), lit(1)
    )
    running_totals = monthly_totals.select(
        *METRIC_KEY,
        "month",
        months_valid.alias("months_valid"),
        *(F.sum(column).over(metric_window).alias(column) for column in ("n", "total")),
    )
    forward_filled = with_metric_value(running_totals).withColumn(
        "later", explode(sequence(lit(0), col("months_valid") - 1))
    )
    return forward_filled.select(
        last_day(add_months("month", "later")).alias("month_end"), "metric", "value"
    )


def raw_vs_standard_gap(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Return the posts that the school-list metric counts under raw names or standardized names, but not both."""
    matches_raw, matches_standard = (
        coalesce(questions.is_listed(*columns), lit(False))
        for columns in (NAME_KINDS, STANDARD_COLUMNS.values())
    )
    side = when(matches_raw, "raw_only").otherwise("standard_only")
    return (
        read_table(spark, data_dir, "applicants")
        .filter(
            is_accepted()
            & (col("degree") == "PhD")
            & is_added_in_year(questions.year)
            & (matches_raw != matches_standard)
        )
        .select("p_id", side.alias("side"), *NAME_KINDS, *STANDARD_COLUMNS.values())
    )
