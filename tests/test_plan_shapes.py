"""Tests for physical plan properties that affect performance at scale."""

import pytest

from applytics.functions.markup import closing_tag_pattern
from applytics.plans import admissions, analysis, archive, name_audits, questions


@pytest.fixture
def plan_of(spark, awkward_tables, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(job):
        job(spark, awkward_tables.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        analysis.analysis_scorecard,
        analysis.scorecard_history,
        analysis.scorecard_wording_diff,
    ],
)
def test_scorecards_scan_once_and_prune_wide_columns(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1 and "comments" not in plan


def test_single_question_uses_predicate_pushdown(plan_of):
    pushed_filters = plan_of(questions.listed_cs_phd).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(date_added,2026-01-01)" in pushed_filters
        and "StringContains(university,XIT)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job", [archive.page_rows, archive.page_layout_check, archive.ignored_score_boxes]
)
def test_page_parsing_extracts_tbody_once_and_stays_in_jvm(plan_of, job):
    plan = plan_of(job)
    assert plan.count(closing_tag_pattern("tbody")) == 1
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Window", "Aggregate")
    )


@pytest.mark.parametrize(
    "job", [name_audits.review_sample, admissions.top_schools_per_program]
)
def test_rank_limits_apply_before_shuffle(plan_of, job):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(job).splitlines()
    )
