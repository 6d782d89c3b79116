"""Tests for scorecard metrics, reporting and publishing, using a table small enough to verify by hand."""

import datetime

import pytest

from applytics.operators.scorecard import Questions, answer, scorecard
from applytics.plans import analysis, quality
from tests.support import make_df, collect_sorted_tuples

QUESTIONS = Questions(
    "Spring 2030",
    2029,
    "Optics",
    "North",
    ("North", "S&T"),
    gre_limit=330,
    gre_aw_limit=5,
)
COLUMNS = "term status us_or_international degree university llm_generated_university gpa gre gre_aw".split()
POSTS = [
    (
        "Spring 2030",
        "Accepted",
        "American",
        "PhD",
        "North College",
        "Unknown",
        3.0,
        331.0,
        0.0,
    ),
    (
        "Spring 2030",
        "Accepted",
        "International",
        "PhD",
        "Far S&T",
        "Far S&T",
        4.0,
        -1.0,
        6.0,
    ),
    (
        "Spring 2030",
        "Rejected",
        "American",
        "Masters",
        "North College",
        None,
        3.4,
        0.0,
        -1.0,
    ),
    (
        "Fall 2029",
        "Accepted",
        None,
        "Masters",
        "north college",
        None,
        -1.0,
        301.0,
        -1.0,
    ),
]
EXPECTED_METRICS = {
    "term_entries": 3,
    "pct_international": 33.33,
    "avg_gpa": 10.4 / 3,
    "avg_gre": 316,
    "avg_gre_v": None,
    "avg_gre_aw": 3,
    "avg_gpa_american": 3.2,
    "pct_accepted": 66.67,
    "avg_gpa_accepted": 3.5,
    "school_cs_masters": 1,
    "listed_cs_phd": 2,
    "listed_cs_phd_std": 1,
    "bad_gre_aw": 1,
    "bad_gre": 1,
}


@pytest.fixture(scope="module")
def posts(spark):
    common_fields = dict(
        program="Arid Optics",
        llm_generated_program="Optics",
        date_added=datetime.date(2029, 12, 31),
        gre_v=-1.0,
    )
    return make_df(
        spark,
        "applicants",
        [
            dict(zip(COLUMNS, post), p_id=p_id, **common_fields)
            for p_id, post in enumerate(POSTS)
        ],
    )


def test_metrics_treat_sentinels_and_nulls_the_same(posts):
    for df in (posts, quality.replace_sentinels_with_nulls(posts)):
        assert dict(
            collect_sorted_tuples(scorecard(df, QUESTIONS), "metric", "value")
        ) == pytest.approx(EXPECTED_METRICS)


def test_acceptance_rate_is_zero_when_status_is_null(spark):
    null_status_df = make_df(spark, "applicants", [dict(p_id=1, term="Fall 2026")])
    assert collect_sorted_tuples(answer(null_status_df, 5)) == [
        (5, "pct_accepted", 0.0)
    ]


def test_unknown_question_number_raises(posts):
    with pytest.raises(ValueError):
        answer(posts, 12)


def test_report_numbers_items_and_formats_each_answer_type(posts, store):
    items = sorted(analysis.publish_report(posts, store, QUESTIONS).collect())
    expected_means = "GPA: 3.466667, GRE: 316.000000, GRE-V: None, GRE-AW: 3.000000"
    assert [item.answer for item in items] == [
        "3",
        "33.33",
        expected_means,
        "3.200000",
        "66.67",
        "3.500000",
        *"12111",
    ]
    assert (
        items[0].item_html
        == "<li><h4>1. How many posts are for Spring 2030?</h4><p>Answer: 3</p></li>"
    )
    assert "S&amp;T" in items[7].item_html

    text_lines, html_lines = (
        [line for (line,) in store.read(name).collect()]
        for name in ("report_text", "report_html")
    )
    assert text_lines[::2] == [
        f"{number}. {item.question}" for number, item in enumerate(items, start=1)
    ]
    assert text_lines[1::2] == [f"Answer: {item.answer}" for item in items]
    assert html_lines == ["<ul>", *(item.item_html for item in items), "</ul>"]


def test_report_values_match_scorecard(spark, tables):
    expected = {
        row["question_no"]: row["value"]
        for row in tables.scorecard_of(tables["applicants"])
        if "avg_gre" not in row["metric"]
    }
    assert dict(
        collect_sorted_tuples(
            analysis.analysis_report(spark, tables.folder), "question_no", "value"
        )
    ) == pytest.approx(expected)


def test_scorecard_is_published_only_if_all_checks_pass(posts, store):
    analysis.publish_scorecard_if_valid(posts, store, QUESTIONS)
    assert collect_sorted_tuples(
        store.read("scorecard_checks").filter("NOT passed"), "metric"
    ) == [("avg_gre_v",)]
    assert "scorecard" not in store
    analysis.publish_scorecard_if_valid(
        posts.replace(-1.0, 150.0, "gre_v"), store, QUESTIONS
    )
    assert store.read("scorecard").count() == 14
