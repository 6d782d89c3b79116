"""Tests that streaming results are unaffected by batch boundaries, redelivery, failures and restarts."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from applytics.operators.pulls import parse_fetched_records
from applytics.operators.scorecard import Questions
from applytics.plans.loading import append_new_posts
from applytics.plans.pulls import FETCH_ENTRY_KEY, quarantine_fetched
from applytics.session import BATCH_BYTES_CONF, SMALL_SCAN_PARTITION_BYTES
from applytics.sources.keyed import KeyedTable
from applytics.sources.scratch import materialize
from applytics.sources.store import Store
from applytics.sources.tables import applicants, open_applicants_store
from applytics.streaming import events, fetches, posts, runner
from applytics.streaming.runner import read_landing_stream
from tests import awkward
from tests.brute.basics import to_post
from tests.brute.uploads import parse_envelope
from tests.support import (
    Tables,
    make_arrow_table,
    assert_same_rows,
    make_df,
    record,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)
from tests.test_results import JOBS, compute_expected_rows


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes a new landing file and runs a job from its checkpoint to completion."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, rows, table="raw_records"):
        pq.write_table(
            make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        reopened_store = Store(spark, store.path)
        job(
            read_landing_stream(spark, str(landing_dir), table), reopened_store
        ).awaitTermination()
        return reopened_store

    return write_and_run


def compute_expected_quarantines(name, tables):
    """Return the key columns and expected keys for each of a streaming job's quarantine datasets."""
    if name == "stream_record_upsert":
        rejected_keys = {
            (row["record_no"],) for row in tables["raw_records"] if not to_post(row)
        }
        return {"rejected_records": (["record_no"], rejected_keys)}
    if name == "stream_standardize_files":
        rejected_upload_keys = []
        for file in tables["record_files"]:
            shape, items = parse_envelope(file["payload"])
            invalid_row_numbers = [
                n for n, item in enumerate(items, start=1) if not isinstance(item, dict)
            ]
            rejected_upload_keys += [
                (file["file_id"], n)
                for n in (invalid_row_numbers if shape in ("list", "rows") else [0])
            ]
        return {"rejected_uploads": (["file_id", "row_no"], rejected_upload_keys)}
    return {}


@pytest.mark.parametrize(
    "name, batch_no, published",
    [
        ("stream_daily_intake", 0, True),
        ("stream_fetch_health", 0, True),
        ("stream_pull_ingest", 1, False),
        ("stream_record_upsert", 1, True),
        ("stream_score_alerts", 2, False),
        ("stream_scorecard", 1, True),
        ("stream_standardize_files", 0, True),
        ("stream_status_changes", 1, False),
    ],
)
def test_output_is_exactly_once_on_failure_before_or_after_commit(
    spark, store, awkward_tables, stop_at, name, batch_no, published
):
    stop_at(lambda state: batch_no in state["progress"].values(), published)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        JOBS[name](spark, awkward_tables.folder, store.path)
    assert_same_rows(
        JOBS[name](spark, awkward_tables.folder, store.path),
        compute_expected_rows(name, awkward_tables),
    )
    for dataset, (key_columns, expected_keys) in compute_expected_quarantines(
        name, awkward_tables
    ).items():
        assert (
            collect_sorted_tuples(Store(spark, store.path).read(dataset), *key_columns)
            == sorted(expected_keys)
            != []
        )


def test_replay_ingests_new_rows_and_limits_batch_size(
    spark, store, tmp_path, configure
):
    out_of_range_records = [
        record(record_no, record_no, gre="400") for record_no in range(60)
    ]
    for n_rows in (1, 60, 60):
        folder = Tables.write(
            tmp_path / "tables", raw_records=out_of_range_records[:n_rows]
        ).folder
        configure(
            {
                BATCH_BYTES_CONF: str(
                    (tmp_path / "tables" / "raw_records.parquet").stat().st_size // 4
                    + 1
                )
            }
        )
        assert collect_sorted_tuples(
            events.stream_score_alerts(spark, folder, store.path), "id"
        ) == [(n,) for n in range(n_rows)]
    batch_dirs = (tmp_path / "the store" / "landing" / "raw_records").iterdir()
    assert sorted(pq.read_table(folder).num_rows for folder in batch_dirs) == [
        1,
        14,
        15,
        15,
        15,
    ]


def test_streaming_scorecard_is_recomputed_when_questions_change(deliver):
    records = [
        record(1, 1, term="Fall 2026"),
        record(2, 2, term="Fall 2025"),
        record(3, 3, term="Fall 2025"),
    ]
    for term, rows, expected in (
        ("Fall 2026", records, 1),
        ("Fall 2025", [], 2),
        ("Fall 2026", [], 1),
    ):
        store = deliver(
            partial(posts.maintain_scorecard, questions=Questions(term=term)), rows
        )
        assert (
            dict(collect_sorted_tuples(store.read("scorecard"), "metric", "value"))[
                "term_entries"
            ]
            == expected
        )


def test_scorecard_shuffles_only_updated_posts(spark, store, tmp_path, as_if_large):
    tables = Tables.write(
        tmp_path / "tables",
        applicants=[dict(p_id=n, program="x" * 500) for n in range(1000)],
    )
    store = open_applicants_store(spark, tables.folder, store.path)
    applicants_table = applicants(store)
    amended_table = KeyedTable(store, "amended_posts")
    store.commit(
        partition_change := applicants_table.partitioning(),
        amended_table.replacing(make_df(spark, "applicants", [dict(p_id=4)])),
    )
    existing_df = posts._lookup_existing_versions(
        materialize(spark.range(3, 5).toDF("p_id")), applicants_table, amended_table
    )
    assert (
        measure_shuffle_bytes(partition_change.rows) == 0
        and measure_shuffle_bytes(existing_df) < 50 * 500
    )
    assert collect_sorted_tuples(existing_df, "p_id", "is_amended") == [
        (3, False),
        (4, False),
        (4, True),
    ]


def test_upsert_bounds_task_memory_with_small_splits_and_sort_merge_join(
    spark, deliver, monkeypatch, capsys
):
    split_sizes = []
    original_rows_of = posts._rows_of
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def spy_rows_of(*args):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        (df := original_rows_of(*args)).explain()
        return df

    monkeypatch.setattr(posts, "_rows_of", spy_rows_of)
    store = deliver(
        posts.upsert_records,
        [*[record(1, 1, hour=1)] * 3, record(2, 1), record(3, 1, hour=2, gpa="bad")],
    )
    assert collect_sorted_tuples(
        posts.read_current_posts(store), "p_id", "record_no"
    ) == [(1, 1)]
    assert (
        split_sizes == [str(SMALL_SCAN_PARTITION_BYTES)]
        and spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
    )
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Broadcast" not in plan
        and "HashAggregate" not in plan
    )


def test_upsert_state_holds_one_narrow_row_per_post_and_filters_stale_records(
    spark, deliver, configure, tmp_path
):
    configure({runner.STATE_STORE_PROVIDER_KEY: runner.ROCKSDB_PROVIDER})
    hot_key_records = [
        record(record_no, 1, hour=record_no % 7) for record_no in range(2, 300)
    ]
    first_snapshot = deliver(posts.upsert_records, [*hot_key_records, record(1, 10**9)])
    second_snapshot = deliver(
        posts.upsert_records, [*hot_key_records, record(300, 1), record(301, 10**9)]
    )
    assert [
        old == new
        for old, new in zip(
            first_snapshot.partitions("posts"), second_snapshot.partitions("posts")
        )
    ] == [True, False]
    assert collect_sorted_tuples(
        posts.read_current_posts(second_snapshot), "p_id", "record_no"
    ) == [(1, 293), (10**9, 301)]
    # Copy the checkpoint because Spark's state store reader cannot open a path that contains a space.
    checkpoint_dir = shutil.copytree(
        tmp_path / "the store" / "_checkpoints" / "upsert_records",
        tmp_path / "checkpoint",
    )
    state_df = spark.read.load(str(checkpoint_dir), "statestore")
    assert (
        collect_sorted_tuples(state_df, "key.p_id") == [(1,), (10**9,)]
        and "comments" not in state_df.schema.simpleString()
    )


def test_seen_posts_are_deduplicated_from_state_without_table_lookup(deliver):
    def make_fetch(fetch_id, *post_ids):
        html = awkward.body(
            *(
                awkward.entry(post_id, comment=f"fetch {fetch_id}")
                for post_id in post_ids
            )
        )
        return dict(fetch_id=fetch_id, pull_id=1, page=1, http_status=200, html=html)

    store = deliver(
        fetches.ingest_pages,
        [make_fetch(2, 7, 7, 6), make_fetch(1, 7), make_fetch(1, 7)],
        "pull_pages",
    )
    assert collect_sorted_tuples(store.read("applicants"), "p_id", "comments") == [
        (6, "fetch 2"),
        (7, "fetch 1"),
    ]
    store.drop("applicants")
    store = deliver(
        fetches.ingest_pages, [make_fetch(1, 7), make_fetch(3, 8, 7, 6)], "pull_pages"
    )
    assert collect_sorted_tuples(store.read("applicants"), "p_id") == [(8,)]


def test_pages_are_parsed_once_per_batch_for_state_and_table(
    spark, store, tmp_path, capsys
):
    (landing_dir := tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("pull_pages", [dict(fetch_id=1)]), landing_dir / "0.parquet"
    )
    (
        query := fetches.ingest_pages(
            read_landing_stream(spark, str(landing_dir), "pull_pages"), store
        )
    ).awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "StateStoreSave" in plan
        and "partial_min" in plan
    )


def test_streaming_page_quarantine_matches_batch(spark, store, awkward_tables):
    fetches.stream_pull_ingest(spark, awkward_tables.folder, store.path)
    parsed_df = parse_fetched_records(
        make_df(spark, "pull_pages", awkward_tables["pull_pages"])
    )
    for change in quarantine_fetched(parsed_df, Store(spark)):
        assert (
            collect_sorted_tuples(
                Store(spark, store.path).read(change.dataset), *FETCH_ENTRY_KEY
            )
            == collect_sorted_tuples(change.rows, *FETCH_ENTRY_KEY)
            != []
        )


def test_upsert_ignores_late_arriving_older_versions(deliver):
    deliver(posts.upsert_records, [record(5, 1, hour=9), record(6, 2, hour=9)])
    store = deliver(
        posts.upsert_records,
        [record(7, 1, hour=8), record(4, 1, hour=9), record(8, 2, hour=9)],
    )
    assert collect_sorted_tuples(
        posts.read_current_posts(store), "p_id", "record_no"
    ) == [(1, 5), (2, 8)]


def test_update_retracts_previous_version_from_scorecard(deliver, tmp_path):
    records = [
        record(1, 1, gre="9" * 30, term="Fall 2026"),
        record(2, 2, gre="301.5"),
        record(3, 1, hour=1, gre="300"),
    ]
    for start, end, expected in ((0, 2, 1.0), (2, 3, 0.0)):
        scorecard_df = deliver(posts.maintain_scorecard, records[start:end]).read(
            "scorecard"
        )
        metrics = dict(collect_sorted_tuples(scorecard_df, "metric", "value"))
        assert metrics["term_entries"] == metrics["bad_gre"] == expected
        cumulative_tables = Tables.write(tmp_path / str(end), raw_records=records[:end])
        assert_same_rows(
            scorecard_df, compute_expected_rows("stream_scorecard", cumulative_tables)
        )


def test_streaming_scorecard_includes_posts_batch_loaded_between_runs(spark, deliver):
    store = deliver(posts.maintain_scorecard, [record(1, 1, gpa="2")])
    append_new_posts(
        make_df(spark, "raw_records", [record(2, 1, gpa="1"), record(3, 2, gpa="4")]),
        store,
    )
    scorecard_df = deliver(posts.maintain_scorecard, []).read("scorecard")
    assert (
        dict(collect_sorted_tuples(scorecard_df, "metric", "value"))["avg_gpa"] == 3.0
    )


@pytest.mark.parametrize(
    "name, job, dataset",
    [
        ("stream_daily_intake", events.count_intake, "daily_intake"),
        ("stream_score_alerts", events.alert_on_scores, "score_alerts"),
        ("stream_status_changes", events.track_statuses, "status_changes"),
    ],
)
def test_results_are_unaffected_by_split_batches_and_redelivery(
    deliver, tmp_path, name, job, dataset
):
    timeline = [
        (1, 50, "Interview"),
        (2, 200, "Wait listed"),
        (2, 26, "Rejected"),
        (2, 25, "Rejected"),
    ]
    timeline += [(3, 200, "Accepted"), (4, 175, "Rejected"), (4, 300, "Accepted")]
    records = [
        record(record_no, 1, *timing, status=status, gre="400")
        for record_no, (*timing, status) in enumerate(timeline)
    ]
    for batch in (records[:2], records[:5], [], records[1:]):
        store = deliver(job, batch)
    assert_same_rows(
        store.read(dataset),
        compute_expected_rows(
            name, Tables.write(tmp_path / "all", raw_records=records)
        ),
    )
    if "late_records" in store:
        assert collect_sorted_tuples(
            store.read("late_records"), "record_no", "gre"
        ) == [(3, "400"), (5, "400")]


def test_late_fetches_are_counted_in_their_event_time_hour(deliver, awkward_tables):
    for batch in (
        awkward_tables["pull_pages"][::2],
        awkward_tables["pull_pages"][1::2],
    ):
        store = deliver(fetches.count_fetch_health, batch, "pull_pages")
    assert_same_rows(
        store.read("fetch_health"),
        compute_expected_rows("stream_fetch_health", awkward_tables),
    )
