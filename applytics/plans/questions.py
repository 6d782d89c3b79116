"""Standalone queries for each scorecard question, which benefit from column pruning and predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from applytics.operators.scorecard import DEFAULT_QUESTIONS, Questions, answer
from applytics.sources.tables import read_table


def term_entries(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 1: count the posts for the configured term."""
    return answer(read_table(spark, data_dir, "applicants"), 1, questions)


def pct_international(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 2: compute the percentage of international applicants among posts that report an origin."""
    return answer(read_table(spark, data_dir, "applicants"), 2, questions)


def score_means(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 3: compute the mean of each of the four scores over the posts that report it."""
    return answer(read_table(spark, data_dir, "applicants"), 3, questions)


def avg_gpa_american(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 4: compute the mean GPA of American applicants for the configured term."""
    return answer(read_table(spark, data_dir, "applicants"), 4, questions)


def pct_accepted(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 5: compute the percentage of posts for the configured term that are acceptances."""
    return answer(read_table(spark, data_dir, "applicants"), 5, questions)


def avg_gpa_accepted(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 6: compute the mean GPA of applicants accepted for the configured term."""
    return answer(read_table(spark, data_dir, "applicants"), 6, questions)


def school_cs_masters(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 7: count the master's degree posts for the configured program and school."""
    return answer(read_table(spark, data_dir, "applicants"), 7, questions)


def listed_cs_phd(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 8: count PhD acceptances for the configured year, program and schools, matching on raw names."""
    return answer(read_table(spark, data_dir, "applicants"), 8, questions)


def listed_cs_phd_std(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 9: compute the same count as question 8, matching on standardized names."""
    return answer(read_table(spark, data_dir, "applicants"), 9, questions)


def bad_gre_aw(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 10: count the GRE analytical writing scores above the maximum."""
    return answer(read_table(spark, data_dir, "applicants"), 10, questions)


def bad_gre(
    spark: SparkSession, data_dir: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Question 11: count the GRE total scores above the maximum."""
    return answer(read_table(spark, data_dir, "applicants"), 11, questions)
