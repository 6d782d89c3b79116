"""Predicates and aggregates shared by the reports on the applicants table."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from applytics.schemas import SCORES, UNKNOWN_UNIVERSITY, MISSING_TEXT

PLACEHOLDER_NAMES = ("", MISSING_TEXT, UNKNOWN_UNIVERSITY)

# Maximum possible value of each score.
SCORE_LIMITS = {"gpa": 4.0, "gre": 340.0, "gre_v": 170.0, "gre_aw": 6.0}


def is_accepted() -> Column:
    """Check whether the post reports an acceptance."""
    return col("status") == "Accepted"


def is_valid_name(column: str) -> Column:
    """Check whether the column holds a name rather than null or a placeholder. The result is never null."""
    return col(column).isNotNull() & ~col(column).isin(*PLACEHOLDER_NAMES)


def is_reported(score: str) -> Column:
    """Check whether a score was reported. Zero is valid only for analytical writing (``gre_aw``)."""
    return col(score) >= 0 if score == "gre_aw" else col(score) > 0


def score_or_null(score: str) -> Column:
    """Return the score if reported, else null. Handles missing scores stored as either -1.0 or null."""
    return when(is_reported(score), col(score))


def unpivot_scores() -> Column:
    """Unpivot the four scores into ``score`` and ``value`` rows; ``value`` is null if not reported."""
    return inline(
        array(
            *(
                struct(lit(name).alias("score"), score_or_null(name).alias("value"))
                for name in SCORES
            )
        )
    )


def is_added_in_year(year: int) -> Column:
    """Check whether the post was added in ``year``, using a date range to allow pruning by Parquet statistics."""
    return col("date_added").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )


def year_added() -> Column:
    """Return the year of ``date_added``."""
    return F.year("date_added").alias("year_added")


def percent(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimals; null if ``denominator`` is 0.

    Uses integer arithmetic so that ties round exactly, which a floating-point ratio does not guarantee.
    """
    return expr(
        f"((20000 * bigint(`{numerator}`) + `{denominator}`) div (2 * nullif(`{denominator}`, 0))) / 100D"
    )


def entry_count_aggs() -> list[Column]:
    """Return the ``n_entries`` and ``n_accepted`` aggregate expressions."""
    return [count("*").alias("n_entries"), count_if(is_accepted()).alias("n_accepted")]


def pct_accepted() -> Column:
    """Compute the acceptance percentage from the columns produced by :func:`entry_count_aggs`."""
    return percent("n_accepted", "n_entries").alias("pct_accepted")
