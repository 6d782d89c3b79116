"""Tests for querying the applicants table by name in Spark SQL."""

import pytest

from applytics import cli
from applytics.operators import pulls
from applytics.operators.scorecard import Questions, scorecard
from applytics.plans import loading, named_table
from applytics.schemas import APPLICANTS_SCHEMA
from applytics.sources.store import Store
from applytics.sources.tables import read_table
from tests.support import assert_same_rows, make_df, record, collect_sorted_tuples
from tests.test_results import compute_expected_rows


def test_view_reflects_latest_commit_and_can_be_registered_in_new_session(
    spark, store, stop_at, capsys
):
    def upsert(*records):
        loading.upsert_latest(
            make_df(spark, "raw_records", records), Store(spark, store.path)
        )

    loading.append_new_posts(
        make_df(spark, "raw_records", [record(1, 1, term="old")]),
        store,
        trace=("batch_id",),
    )
    store.create_view("my_posts", "applicants", APPLICANTS_SCHEMA.names)
    upsert(record(2, 1, term="new"), record(3, 2**40, term="far"))
    stop_at(lambda state: True)
    with pytest.raises(InterruptedError):
        upsert(record(4, 1, term="half written"))

    new_session = spark.newSession()
    named_table.register_store_in_sql(new_session, store.path)
    for df in (
        spark.table("my_posts"),
        new_session.table("my_posts"),
        new_session.table("applicants"),
    ):
        assert df.columns == APPLICANTS_SCHEMA.names and collect_sorted_tuples(
            df, "p_id", "term"
        ) == [(1, "new"), (2**40, "far")]
    cli.main(
        [
            "sql",
            store.path,
            "SELECT max(p_id) + (SELECT count(*) FROM rejected_records) FROM my_posts",
        ]
    )
    assert str(2**40) in capsys.readouterr().out


@pytest.mark.parametrize(
    "questions",
    [
        Questions(term="F26", year=2025, earlier_wording=True),
        Questions(school="'", listed_schools=()),
    ],
)
def test_sql_scorecard_matches_dataframe_scorecard_for_custom_questions(
    spark, awkward_tables, questions
):
    (
        posts_df := read_table(spark, awkward_tables.folder, "applicants")
    ).createOrReplaceTempView("posts")
    scorecard_df = named_table.query_scorecard(spark, "posts", questions).drop(
        "table_rows", "max_id"
    )
    assert_same_rows(
        scorecard_df, (row.asDict() for row in scorecard(posts_df, questions).collect())
    )


def test_refresh_pushes_down_known_max_id_when_computing_watermark(
    spark, awkward_tables, stop_at, monkeypatch
):
    captured_dfs = []
    original_greatest_id = pulls.greatest_id

    def greatest_id_spy(posts_df, *known_id):
        captured_dfs.append(posts_df)
        return original_greatest_id(posts_df, *known_id)

    monkeypatch.setattr(pulls, "greatest_id", greatest_id_spy)
    stop_at(
        lambda state: "load_log" in state["datasets"]
        and state["datasets"]["load_log"]["paths"]
    )
    with pytest.raises(InterruptedError):
        named_table.refresh_sql_table(spark, awkward_tables.folder)
    watermark = max(post["p_id"] for post in awkward_tables["applicants"])
    assert (
        f"GreaterThanOrEqual(p_id,{watermark})"
        in captured_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "ids, mark", [([], None), ([None], None), ([-3, None, 0, 0], 0), ([7, 2], 7)]
)
def test_stale_or_incorrect_known_id_does_not_change_watermark(spark, ids, mark):
    posts_df = make_df(spark, "applicants", [dict(p_id=p_id) for p_id in ids])
    assert {
        pulls.greatest_id(posts_df, known_id) for known_id in (None, -9, 0, 7, 8)
    } == {mark}


def test_refresh_interrupted_after_upsert_resumes_and_is_idempotent(
    spark, store, awkward_tables, stop_at
):
    stop_at(lambda state: 2 in state["progress"].values())
    with pytest.raises(InterruptedError):
        named_table.refresh_sql_table(
            spark, awkward_tables.folder, store.path, "refreshed"
        )
    snapshots = []
    for _ in range(2):
        scorecard_df = named_table.refresh_sql_table(
            spark, awkward_tables.folder, store.path, "refreshed"
        )
        assert_same_rows(
            scorecard_df, compute_expected_rows("refresh_sql_table", awkward_tables)
        )
        snapshots.append(collect_sorted_tuples(spark.table("refreshed")))
    rejects = collect_sorted_tuples(
        Store(spark, store.path).read("rejected_records"), "record_no"
    )
    assert snapshots[0] == snapshots[1] and len(rejects) == len(set(rejects)) > 0
