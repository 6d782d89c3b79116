"""Compute the fourteen metrics that answer the eleven scorecard questions in a single scan.

Every metric is derived from a *tally*, a partial aggregate holding the count of matching rows (``n``) and
the sum of a value over them (``total``). Tallies are additive, so the same definitions work for a full
table, its monthly history, and a stream that keeps one tally per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from applytics.functions.measures import (
    SCORE_LIMITS,
    is_added_in_year,
    is_accepted,
    is_reported,
    percent,
)
from applytics.functions.text import contains_any
from applytics.schemas import NAME_KINDS, SCORES, STANDARD_COLUMNS

COUNT, MEAN, PERCENT = "count", "mean", "percent"
METRIC_KEY = ("question_no", "metric", "form")


@dataclass(frozen=True)
class Metric:
    """An aggregate over rows matching ``where``: their count, the mean of ``of``, or the percent where ``of`` is true."""

    question_no: int
    name: str
    form: str
    where: Column
    of: Column | None = None


@dataclass(frozen=True)
class Questions:
    """Parameters of the scorecard questions.

    ``earlier_wording`` switches questions 4 and 6 to 9 to the looser filters used by legacy reports.
    """

    term: str = "Fall 2026"
    year: int = 2026
    program: str = "Computer Science"
    school: str = "Thornmere Vale"
    listed_schools: Sequence[str] = (
        "Gallowfen University",
        "Xandrel Institute of Technology",
        "XIT",
        "Stavenmoor University",
        "Carrowick Mell",
    )
    gre_limit: float = SCORE_LIMITS["gre"]
    gre_aw_limit: float = SCORE_LIMITS["gre_aw"]
    earlier_wording: bool = False

    def is_listed(self, program_column: str, university_column: str) -> Column:
        """Return whether the given columns contain the configured program and one of the listed schools."""
        return col(program_column).contains(self.program) & contains_any(
            col(university_column), self.listed_schools
        )

    def metrics(self) -> list[Metric]:
        def skip_if_legacy(condition: Column) -> Column:
            return lit(True) if self.earlier_wording else condition

        gpa = col("gpa")
        origin = col("us_or_international")
        degree = col("degree")
        in_term = col("term") == self.term
        accepted = is_accepted()
        has_gpa = is_reported("gpa")
        at_school = col("program").contains(self.program) & col("university").contains(
            self.school
        )
        phd_accepted_in_year = is_added_in_year(self.year) & skip_if_legacy(
            accepted & (degree == "PhD")
        )
        return [
            Metric(1, "term_entries", COUNT, in_term),
            Metric(
                2,
                "pct_international",
                PERCENT,
                origin.isNotNull(),
                origin == "International",
            ),
            *(
                Metric(3, f"avg_{score}", MEAN, is_reported(score), col(score))
                for score in SCORES
            ),
            Metric(
                4,
                "avg_gpa_american",
                MEAN,
                has_gpa & (origin == "American") & skip_if_legacy(in_term),
                gpa,
            ),
            Metric(5, "pct_accepted", PERCENT, in_term, accepted),
            Metric(
                6,
                "avg_gpa_accepted",
                MEAN,
                has_gpa & in_term & skip_if_legacy(accepted),
                gpa,
            ),
            Metric(
                7,
                "school_cs_masters",
                COUNT,
                at_school & skip_if_legacy(degree == "Masters"),
            ),
            Metric(
                8,
                "listed_cs_phd",
                COUNT,
                phd_accepted_in_year & self.is_listed(*NAME_KINDS),
            ),
            Metric(
                9,
                "listed_cs_phd_std",
                COUNT,
                phd_accepted_in_year & self.is_listed(*STANDARD_COLUMNS.values()),
            ),
            Metric(10, "bad_gre_aw", COUNT, col("gre_aw") > self.gre_aw_limit),
            Metric(11, "bad_gre", COUNT, col("gre") > self.gre_limit),
        ]


DEFAULT_QUESTIONS = Questions()


def tallies(
    posts: DataFrame, metrics: Sequence[Metric], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``total`` in a single aggregation, returning one row per metric and group."""
    aggregates, stack_rows = [], []
    for index, metric in enumerate(metrics):
        aggregates.append(count_if(metric.where).alias(f"n{index}"))
        if metric.of is not None:
            aggregates.append(
                F.sum(when(metric.where, metric.of.cast("double"))).alias(
                    f"total{index}"
                )
            )
        total_expr = "0D" if metric.of is None else f"zeroifnull(total{index})"
        stack_rows.append(
            f"{metric.question_no}, '{metric.name}', '{metric.form}', n{index}, {total_expr}"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(METRIC_KEY)}, n, total)"
    return posts.groupBy(*group_by).agg(*aggregates).selectExpr(*group_by, stack_expr)


def with_metric_value(tallies_df: DataFrame) -> DataFrame:
    """Add each metric's ``value``. If no rows match, a count is 0 and a mean or percent is null."""
    metric_type = col("form")
    value = when(metric_type == MEAN, try_divide("total", "n")).when(
        metric_type == PERCENT, percent("total", "n")
    )
    return tallies_df.withColumn("value", value.otherwise(col("n").cast("double")))


def tallies_to_answers(tallies_df: DataFrame) -> DataFrame:
    """Convert tallies to rows of ``question_no``, ``metric`` and ``value``."""
    return with_metric_value(tallies_df).select("question_no", "metric", "value")


def scorecard(posts: DataFrame, questions: Questions = DEFAULT_QUESTIONS) -> DataFrame:
    """Compute all fourteen scorecard metrics."""
    return tallies_to_answers(tallies(posts, questions.metrics()))


def answer(
    posts: DataFrame, question_no: int, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compute the scorecard rows for one question. If it has a single metric, its filter is pushed down to the scan."""
    metrics = [
        metric for metric in questions.metrics() if metric.question_no == question_no
    ]
    if not metrics:
        raise ValueError(f"there is no question {question_no}")
    return tallies_to_answers(
        tallies(posts.filter(metrics[0].where) if len(metrics) == 1 else posts, metrics)
    )
