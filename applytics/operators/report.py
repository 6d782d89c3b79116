"""Render the scorecard as text or HTML, and run data quality checks before it is published."""

from __future__ import annotations

import html

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    format_string,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from applytics.operators.scorecard import (
    COUNT,
    MEAN,
    PERCENT,
    Questions,
    with_metric_value,
)
from applytics.schemas import MISSING_TEXT

_SCORE_LABELS = {
    "avg_gpa": "GPA",
    "avg_gre": "GRE",
    "avg_gre_v": "GRE-V",
    "avg_gre_aw": "GRE-AW",
}


def get_question_texts(questions: Questions) -> list[str]:
    """Return the text of the eleven questions, in order."""
    term, program = questions.term, questions.program
    return [
        f"How many posts are for {term}?",
        "What percent of posts that state an origin come from international applicants?",
        "What are the mean GPA, GRE, GRE verbal and GRE essay scores, where reported?",
        f"What is the mean GPA of American applicants for {term}?",
        f"What percent of posts for {term} are acceptances?",
        f"What is the mean GPA of applicants accepted for {term}?",
        f"How many posts are for a master's degree in {program} at {questions.school}?",
        f"How many PhD acceptances in {program} were posted in {questions.year}"
        f" for one of: {', '.join(questions.listed_schools)}?",
        "How many does question 8 count on the standard names instead of the typed ones?",
        f"How many GRE essay scores are above the maximum of {questions.gre_aw_limit:g}?",
        f"How many GRE scores are above the maximum of {questions.gre_limit:g}?",
    ]


def build_report_items(tallies_df: DataFrame, questions: Questions) -> DataFrame:
    """Return one row per question with its text, formatted answer, HTML list item and first metric value."""
    metric = col("metric")
    question_no = col("question_no")
    labelled_means = (
        concat(lit(f"{label}: "), F.max(when(metric == name, col("text"))))
        for name, label in _SCORE_LABELS.items()
    )
    answers = (
        with_metric_value(tallies_df)
        .withColumn("text", _format_value())
        .groupBy("question_no")
        .agg(
            when(count("*") > 1, concat_ws(", ", *labelled_means))
            .otherwise(F.max("text"))
            .alias("answer"),
            min_by("value", "metric").alias("value"),
        )
    )
    question_text = element_at(lit(get_question_texts(questions)), question_no)
    escaped_text = element_at(
        lit([html.escape(text, quote=False) for text in get_question_texts(questions)]),
        question_no,
    )
    item_html = format_string(
        "<li><h4>%d. %s</h4><p>Answer: %s</p></li>", question_no, escaped_text, "answer"
    )
    return answers.select(
        "question_no",
        question_text.alias("question"),
        "answer",
        item_html.alias("item_html"),
        "value",
    )


def render_plain_text(items: DataFrame) -> DataFrame:
    """Render the report items as a single plain-text string, in question order."""
    paragraph = format_string("%d. %s\nAnswer: %s", "question_no", "question", "answer")
    return items.agg(_concat_in_question_order(paragraph).alias("value"))


def render_html_list(items: DataFrame) -> DataFrame:
    """Render the report items as a single HTML list."""
    return items.agg(
        format_string(
            "<ul>\n%s\n</ul>", _concat_in_question_order(col("item_html"))
        ).alias("value")
    )


def with_check_results(tallies_df: DataFrame) -> DataFrame:
    """Add each metric's ``value``, the applicable ``check_name`` and a ``passed`` flag."""
    value = col("value")
    is_percent = col("form") == PERCENT
    must_be_positive = (col("form") == MEAN) | (col("metric") == "term_entries")
    check_name = (
        when(is_percent, "percent_format")
        .when(must_be_positive, "positive")
        .otherwise("non_negative")
    )
    passed = (
        when(value.isNull(), False)
        .when(is_percent, _format_value().rlike(r"\A[0-9]+(\.[0-9]{1,2})?\z"))
        .when(must_be_positive, value > 0)
        .otherwise(value >= 0)
    )
    return with_metric_value(tallies_df).withColumns(
        {"check_name": check_name, "passed": passed}
    )


def _format_value() -> Column:
    metric_type = col("form")
    return (
        when(col("value").isNull(), MISSING_TEXT)
        .when(metric_type == COUNT, col("n").cast("string"))
        .when(metric_type == PERCENT, format_string("%.2f", "value"))
        .otherwise(format_string("%.6f", "value"))
    )


def _concat_in_question_order(text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct("question_no", text.alias("text"))))["text"],
        "\n",
    )
