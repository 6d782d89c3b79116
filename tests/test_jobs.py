"""Tests for batch job outputs, recovery after interruption, and idempotency."""

import datetime
import json
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from applytics.operators import joins, pages
from applytics.operators.naming import NameRules
from applytics.operators.records import RejectedInputError
from applytics.operators.replies import ModelUnavailableError
from applytics.plans import (
    analysis,
    archive,
    inference,
    loading,
    name_audits,
    name_updates,
    names,
    pulls,
    quality,
    rebuild,
    recovery,
    uploads,
)
from applytics.schemas import APPLICANTS_SCHEMA, JSON_KEYS, RECORD_SCHEMA, TABLE_SCHEMAS
from applytics.sources.store import Replace, Store
from applytics.sources.tables import applicants
from tests import awkward
from tests.brute import pulls as brute_pulls
from tests.brute import uploads as brute_uploads
from tests.brute.names import canonical
from tests.support import (
    MAY_FIRST,
    Tables,
    assert_same_rows,
    make_df,
    record,
    count_scanned_rows,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


def reopen_store(store):
    return Store(store.spark, store.path)


def json_lines(store, dataset):
    return [
        json.loads(line)
        for (line,) in store.spark.read.text(store.paths(dataset)).collect()
    ]


def sizes(store, *datasets):
    return [reopen_store(store).read(dataset).count() for dataset in datasets]


def test_clean_archive_overwrites_records_bodies_and_rejects(spark, store):
    page = awkward.body(
        awkward.entry(7, comment="R&amp;D"), awkward.entry(6, status="Accepted")
    )
    pages_df = make_df(
        spark,
        "page_archive",
        [dict(page=1, html=f"<table>{page}</table>"), dict(page=2, html="<p>busy</p>")],
    )
    with pytest.raises(RejectedInputError):
        archive.clean_archive(pages_df, store, strict=True)
    assert reopen_store(store).version == 0

    for _ in range(2):
        archive.clean_archive(pages_df, store, base_url="https://mirror.example")
    [written] = json_lines(store, "records")
    assert list(written) == [
        JSON_KEYS.get(field, field) for field in RECORD_SCHEMA.names
    ]
    assert (written["id"], written["url"], written["comments"]) == (
        7,
        "https://mirror.example/result/7",
        "R&D",
    )
    assert collect_sorted_tuples(store.read("page_bodies")) == [(1, page)]
    rejects = collect_sorted_tuples(store.read("rejected_entries"), "reason", "markup")
    assert rejects == [
        ("no_body", "<p>busy</p>"),
        ("status", awkward.entry(6, status="Accepted")),
    ]


def test_pull_recovers_from_interruption_and_is_idempotent(
    spark, store, awkward_tables, stop_at
):
    stop_at(lambda state: "load_log" in state["datasets"])
    with pytest.raises(InterruptedError):
        pulls.incremental_pull(spark, awkward_tables.folder, store.path)
    assert sizes(store, "applicants") == [len(awkward_tables["applicants"])]

    fetches_df = make_df(spark, "pull_pages", awkward_tables["pull_pages"])
    expected = brute_pulls.incremental_pull(awkward_tables)
    first_run = pulls.apply_pulls(fetches_df, reopen_store(store))
    assert_same_rows(first_run.added, expected)
    outputs = (
        "applicants",
        "load_log",
        "rejected_fetch_entries",
        "rejected_fetch_records",
    )
    counts_before = sizes(store, *outputs)
    second_run = pulls.apply_pulls(fetches_df, reopen_store(store))
    assert all(counts_before) and sizes(store, *outputs) == counts_before
    assert (
        first_run.max_id == second_run.max_id == max(post["p_id"] for post in expected)
    )


def test_pull_into_empty_table_has_no_watermark(spark, store, awkward_tables):
    fetches = awkward_tables["pull_pages"]
    added_df = pulls.apply_pulls(make_df(spark, "pull_pages", fetches), store).added
    assert_same_rows(
        added_df,
        brute_pulls.incremental_pull({"applicants": [], "pull_pages": fetches}),
    )


def test_archive_bodies_keeps_latest_successful_fetch(spark, store):
    def make_fetch(fetch_id, status=200):
        return dict(
            fetch_id=fetch_id,
            pull_id=1,
            page=1,
            http_status=status,
            html=awkward.body(awkward.entry(fetch_id)),
        )

    for fetches, expected_id in (
        ([make_fetch(1), make_fetch(2)], 2),
        ([make_fetch(1), make_fetch(2), make_fetch(3, 500)], 2),
        ([make_fetch(4)], 4),
    ):
        pulls.archive_bodies(make_df(spark, "pull_pages", fetches), store)
        assert collect_sorted_tuples(store.read("pull_bodies"), "fetch_id", "body") == [
            (expected_id, make_fetch(expected_id)["html"])
        ]


def test_restarted_rebuild_reuses_completed_stages(
    spark, store, awkward_tables, stop_at
):
    stop_at(lambda state: "applicants" in state["datasets"])
    with pytest.raises(InterruptedError):
        rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path)
    completed_paths = {
        dataset: reopen_store(store).paths(dataset)
        for dataset in ("cleaned_records", "standardized_records")
    }
    assert "applicants" not in reopen_store(store)
    assert (
        rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path).count()
        == 14
    )
    assert {
        dataset: reopen_store(store).paths(dataset) for dataset in completed_paths
    } == completed_paths
    assert all(sizes(store, "rejected_entries", "rejected_archive_records"))


def test_rebuild_quarantine_writes_scan_only_rejected_rows(
    spark, store, awkward_tables, monkeypatch
):
    scan_counts, original_write = {}, Store._write

    def write_with_scan_count(self, change):
        if change.dataset.startswith("rejected"):
            scan_counts[change.dataset] = count_scanned_rows(change.rows)
        return original_write(self, change)

    monkeypatch.setattr(Store, "_write", write_with_scan_count)
    rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path)
    assert len(scan_counts) == 2 and list(scan_counts.values()) == list(
        sizes(store, *scan_counts)
    )


def test_rebuild_preserves_edge_case_rows_and_resumes_without_reject_flag(
    spark, store, awkward_tables, stop_at
):
    stop_at(lambda state: "applicants" in state["datasets"])
    with pytest.raises(InterruptedError):
        rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path)
    interrupted_store = reopen_store(store)
    parsed_df = pages.with_record_fields(
        pages.parse_entries(
            make_df(spark, "page_archive", awkward_tables["page_archive"])
        )
    )
    assert collect_sorted_tuples(
        interrupted_store.read("cleaned_records"), *parsed_df.columns
    ) == collect_sorted_tuples(parsed_df)
    assert collect_sorted_tuples(
        interrupted_store.read("rejected_entries")
    ) == collect_sorted_tuples(
        pages.get_rejected_entries(parsed_df, archive.POSITION_COLUMNS)
    )
    lines = json_lines(interrupted_store, "standardized_records")
    assert (
        len(lines) == parsed_df.filter(pages.is_well_formed()).count()
        and "is_reject" not in lines[0]
    )

    def rebuild_and_collect():
        rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path)
        return [
            collect_sorted_tuples(reopen_store(store).read(name))
            for name in ("applicants", "rejected_archive_records")
        ]

    outputs_with_flag, [writer] = (
        rebuild_and_collect(),
        interrupted_store._state["progress"],
    )
    drop_flag_change = Replace(
        "standardized_records",
        interrupted_store.read("standardized_records").drop("is_reject"),
        "json",
    )
    reopen_store(store).commit(drop_flag_change, progress={writer: 1})
    assert rebuild_and_collect() == outputs_with_flag and all(outputs_with_flag)


def test_rebuild_from_empty_archive_creates_empty_table(spark, store, tmp_path):
    scorecard_df = rebuild.archive_to_scorecard(
        spark, Tables.write(tmp_path / "tables").folder, store.path
    )
    assert scorecard_df.count() == 14 and not any(
        sizes(store, "applicants", "standardized_records", "rejected_entries")
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.append_skip_existing,
        loading.bulk_load_json,
        loading.reseed_table,
        loading.upsert_latest_records,
        names.backfill_standard_names,
    ],
)
def test_job_is_idempotent(spark, store, awkward_tables, job):
    snapshots = []
    for _ in range(2):
        job(spark, awkward_tables.folder, store.path)
        current_store = reopen_store(store)
        snapshots.append(
            (
                collect_sorted_tuples(current_store.read("applicants")),
                "rejected_records" in current_store
                and sizes(store, "rejected_records"),
            )
        )
    assert snapshots[0] == snapshots[1]
    assert len({post[0] for post in snapshots[0][0]}) == len(snapshots[0][0]) > 0


def test_sequential_jobs_and_reports_share_one_store(spark, store, awkward_tables):
    rebuild.archive_to_scorecard(spark, awkward_tables.folder, store.path)
    [n_rebuilt] = sizes(store, "applicants")
    n_pulled = pulls.incremental_pull(spark, awkward_tables.folder, store.path).count()
    n_appended = loading.append_skip_existing(
        spark, awkward_tables.folder, store.path
    ).count()
    loading.upsert_latest_records(spark, awkward_tables.folder, store.path)
    names.backfill_standard_names(spark, awkward_tables.folder, store.path)

    posts = [row.asDict() for row in reopen_store(store).read("applicants").collect()]
    assert len(posts) == n_rebuilt + n_pulled + n_appended
    assert sum(post["batch_id"] is not None for post in posts) == n_appended > 0
    assert_same_rows(
        analysis.analysis_scorecard(spark, store.path),
        awkward_tables.scorecard_of(posts),
    )


def test_backfill_preserves_all_rows_and_other_columns(spark, store, awkward_tables):
    names.backfill_standard_names(spark, awkward_tables.folder, store.path)
    other_columns = APPLICANTS_SCHEMA.names[:-2]
    expected = (
        {column: post[column] for column in other_columns}
        for post in awkward_tables["applicants"]
    )
    assert_same_rows(
        reopen_store(store).read("applicants").select(*other_columns), expected
    )


def test_strict_append_writes_nothing_if_any_record_is_invalid(spark, store):
    with pytest.raises(RejectedInputError, match="3,80"):
        loading.append_new_posts(
            make_df(spark, "raw_records", [record(1, 1), record(2, 2, gpa="3,80")]),
            store,
            strict=True,
        )
    assert "applicants" not in reopen_store(store)


def test_strict_batches_are_atomic_and_processed_once(spark, store):
    initial_records = [
        record(1, 10, 1),
        record(2, 11, 1),
        record(3, 11, 2),
        record(4, 12, 2),
        record(5, 13, 3, gre="x"),
    ]
    loading.load_batches_strictly(make_df(spark, "raw_records", initial_records), store)
    log_df = loading.load_batches_strictly(
        make_df(spark, "raw_records", [*initial_records, record(6, 12, 4)]),
        reopen_store(store),
    )
    expected = [
        (1, "committed", 2),
        (2, "stored_id", 2),
        (3, "bad_value", 2),
        (4, "committed", 3),
    ]
    assert (
        collect_sorted_tuples(log_df, "batch_id", "outcome", "table_rows") == expected
    )
    assert collect_sorted_tuples(reopen_store(store).read("applicants"), "p_id") == [
        (10,),
        (11,),
        (12,),
    ]


def test_standardized_jsonl_preserves_keys_and_supports_append(
    spark, store, awkward_tables
):
    generated_keys = ("llm-generated-program", "llm-generated-university")

    def mask_generated_values(objects):
        return sorted(
            json.dumps(dict(item, **dict.fromkeys(generated_keys)), sort_keys=True)
            for item in objects
        )

    expected = [item for _, item in brute_uploads.objects(awkward_tables)]
    for append, copies in ((False, 1), (True, 2), (False, 1)):
        uploads.standardize_files_to_jsonl(
            spark, awkward_tables.folder, store.path, append
        )
        lines = json_lines(reopen_store(store), "standardized")
        assert mask_generated_values(lines) == mask_generated_values(expected * copies)
    assert all(
        line[generated_keys[0]] != "stale" and line[generated_keys[1]] for line in lines
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_tuples(
            reopen_store(store).read("rejected_uploads"), "reason"
        )
    }
    assert reasons == {"invalid_file", "other_file", "not_an_object"}


def test_imported_exports_match_applicants_schema(spark, store, awkward_tables):
    uploads.import_old_exports(spark, awkward_tables.folder, store.path)
    assert reopen_store(store).read("imported_applicants").schema == APPLICANTS_SCHEMA
    assert {("bad_url",), ("bad_date",)} <= set(
        collect_sorted_tuples(reopen_store(store).read("rejected_exports"), "reason")
    )


def test_export_is_partitioned_by_year_and_overwritten(spark, store, awkward_tables):
    for _ in range(2):
        exported_df = quality.export_null_based_table(
            spark, awkward_tables.folder, store.path
        )
    assert exported_df.count() == len(awkward_tables["applicants"])
    assert {"year_added=2025", "year_added=2026"} <= {
        Path(file).parent.name for file in exported_df.inputFiles()
    }


def test_proposed_rules_match_rule_schema_and_have_new_ids(
    spark, store, awkward_tables
):
    proposals_df = name_audits.mine_fix_rules(spark, awkward_tables.folder, store.path)
    written_df = reopen_store(store).read("proposed_rules")
    assert written_df.schema == TABLE_SCHEMAS["name_rules"]
    new_ids = {rule_id for (rule_id,) in collect_sorted_tuples(written_df, "rule_id")}
    assert len(new_ids) == proposals_df.count() and min(new_ids) > max(
        rule[0] for rule in awkward.RULES
    )


def test_naming_function_is_called_only_for_cache_misses(spark, store, tmp_path):
    # Stub models that return synthetic replies.
    def flaky_model(texts):
        if "crash" in texts:
            raise RuntimeError("out of memory")
        return [
            (
                "no idea"
                if text == "vague"
                else json.dumps({"standardized_program": text.upper()})
            )
            for text in texts
        ]

    def healthy_model(texts):
        return ['{"standardized_program": "second try"}'] * len(texts)

    texts = ["crash", "vague", *"aabcdefgh"]
    files = [dict(file_id=1, payload=json.dumps([{"program": text} for text in texts]))]
    folder = Tables.write(tmp_path / "tables", record_files=files).folder
    expected = {text: text.title() for text in texts}
    first_run_df = inference.infer_missing_replies(
        spark, folder, store.path, flaky_model, "the model"
    )
    assert (
        dict(collect_sorted_tuples(first_run_df, "program_text", "program")) == expected
    )
    assert sizes(store, "reply_cache") == [len(expected) - 1]
    second_run_df = inference.infer_missing_replies(
        spark, folder, store.path, healthy_model, "the model"
    )
    assert dict(
        collect_sorted_tuples(second_run_df, "program_text", "program")
    ) == expected | {"crash": "second try"}


def test_replies_are_cached_in_batches_and_isolated_per_naming_function(spark, store):
    # Stub model that returns synthetic replies.
    def verbose_model(texts):
        return [f'Sure: {{"standardized_program": "No. {text}"}}' for text in texts]

    texts_df = spark.range(9).selectExpr("string(id) AS program_text")
    rules = NameRules(make_df(spark, "name_rules", []))
    rule_names_df = inference.infer_names(texts_df, rules, store)
    assert collect_sorted_tuples(rule_names_df, "source", "program") == [
        ("rules", str(n)) for n in range(9)
    ]
    model_names_df = inference.infer_names(
        texts_df, rules, store, verbose_model, texts_per_commit=4
    )
    assert collect_sorted_tuples(model_names_df, "source", "program") == [
        ("model", f"No. {n}") for n in range(9)
    ]
    assert len(store.paths("reply_cache")) == 1 + 3


def test_interrupted_inference_keeps_queue_and_resumes_without_duplicate_requests(
    spark, store, stop_at, tmp_path
):
    # Stub model that logs the texts it receives.
    def recording_model(texts):
        with open(tmp_path / "asked", "a") as request_log:
            request_log.write("".join(f"{text}\n" for text in texts))
        return ["{}"] * len(texts)

    texts_df = spark.range(30).selectExpr("string(id) AS program_text")
    rules = NameRules(make_df(spark, "name_rules", []))
    stop_at(
        lambda state: len(state["datasets"]["reply_cache"]["paths"]) == 2,
        published=True,
    )
    with pytest.raises(InterruptedError):
        inference.infer_names(
            texts_df, rules, store, recording_model, texts_per_commit=10
        )
    assert set(
        collect_sorted_tuples(
            reopen_store(store).read("reply_queue"), "instalment", "reply"
        )
    ) == {(0, "{}"), (1, "{}"), (2, None)}
    assert (
        inference.infer_names(
            texts_df, rules, reopen_store(store), recording_model, texts_per_commit=30
        ).count()
        == 30
    )
    assert sorted(map(int, (tmp_path / "asked").read_text().split())) == list(range(30))


def test_unavailable_model_fails_the_job(spark, awkward_tables):
    def unavailable_model(texts):
        raise ModelUnavailableError("no weights")

    with pytest.raises(PythonException, match="ModelUnavailableError"):
        inference.infer_missing_replies(
            spark, awkward_tables.folder, naming_function=unavailable_model
        )


def test_unusable_replies_lower_model_accuracy(spark, tmp_path):
    # The replies are synthetic.
    replies = {
        "law": '{"standardized_program": "Law"}',
        "art": '{"standardized_program": "Law"}',
        "music": "Sorry!",
    }
    tables = Tables.write(
        tmp_path,
        model_replies=[
            dict(reply_id=n, program_text=text, reply=replies[text])
            for n, text in enumerate(replies)
        ],
        name_labels=[
            dict(label_id=n, program_text=text, true_program=text.title())
            for n, text in enumerate([*replies, "drama"])
        ],
    )
    report_df = (
        name_audits.model_vs_rules_accuracy(spark, tables.folder)
        .filter("kind = 'program'")
        .drop("kind")
    )
    assert collect_sorted_tuples(report_df) == [
        ("model", 4, 1, 1, 1, 1, 33.33),
        ("rules", 4, 1, 0, 0, 3, 100.0),
    ]


def test_load_log_is_updated_when_pull_is_retried_after_a_run(spark, store):
    def make_fetch(fetch_id, pull_id, status, *ids):
        html = awkward.body(*map(awkward.entry, ids))
        return dict(
            fetch_id=fetch_id,
            pull_id=pull_id,
            page=1,
            fetched_at=MAY_FIRST,
            http_status=status,
            html=html,
        )

    fetches = [
        make_fetch(1, 1, 200, 5),
        make_fetch(2, 2, 500),
        make_fetch(3, 3, 500),
        make_fetch(4, 2, 200, 8, 7),
    ]
    logs = []
    for available_fetches in (fetches[:3], fetches, fetches):
        pulls.apply_pulls(make_df(spark, "pull_pages", available_fetches), store)
        logs.append(collect_sorted_tuples(store.read("load_log").drop("started_at")))
    assert logs[0] == [
        (1, 1, 1, 1, "loaded", 5),
        (2, 1, 0, 0, "void", 5),
        (3, 1, 0, 0, "void", 5),
    ]
    assert (
        logs[1]
        == logs[2]
        == [
            (1, 1, 1, 1, "loaded", 5),
            (2, 2, 1, 2, "loaded", 8),
            (3, 1, 0, 0, "void", 8),
        ]
    )


def test_stored_scorecard_is_unchanged_by_second_pull_and_analysis(
    spark, store, awkward_tables
):
    first_run, second_run = (
        collect_sorted_tuples(
            pulls.pull_then_analysis(spark, awkward_tables.folder, store.path)
        )
        for _ in range(2)
    )
    posts = [
        *awkward_tables["applicants"],
        *brute_pulls.incremental_pull(awkward_tables),
    ]
    assert_same_rows(
        reopen_store(store).read("scorecard"), awkward_tables.scorecard_of(posts)
    )
    assert any(before != after for *_, before, after in first_run)
    assert all(before == pytest.approx(after) for *_, before, after in second_run)


def test_page_rejects_are_quarantined(spark, store, awkward_tables):
    rejects_df = archive.page_rejects(spark, awkward_tables.folder, store.path)
    assert (
        collect_sorted_tuples(
            reopen_store(store).read("rejected_entries"), *rejects_df.columns
        )
        == collect_sorted_tuples(rejects_df)
        != []
    )


def test_upsert_rewrites_only_changed_partitions(spark, store):
    def upsert_and_get_paths(*records):
        loading.upsert_latest(make_df(spark, "raw_records", records), store)
        return set(store.paths("applicants"))

    first_paths = upsert_and_get_paths(record(1, 1))
    all_paths = upsert_and_get_paths(record(1, 1), record(2, 10**9))
    assert (
        first_paths
        < all_paths
        == upsert_and_get_paths(record(3, 1), record(4, 10**9, gpa="bad"))
    )
    assert (
        all_paths & upsert_and_get_paths(record(5, 1), record(6, 10**9, comments=None))
        == first_paths
    )


def test_upsert_reports_actions_without_shuffling_unmatched_target_rows(
    spark, store, as_if_large
):
    loading.append_new_posts(
        make_df(
            spark,
            "raw_records",
            [record(n, n, comments="x" * 500) for n in range(1000)],
        ),
        store,
    )
    incoming_records = [record(1, 0), record(2, 1, comments="x" * 500), record(3, 1000)]
    merged_df = loading.upsert_latest(
        make_df(spark, "raw_records", incoming_records), store
    )
    assert measure_shuffle_bytes(merged_df) < 50 * 500
    assert collect_sorted_tuples(merged_df, "p_id", "action") == list(
        enumerate(["updated", "unchanged", *["kept"] * 998, "inserted"])
    )


def test_upsert_scans_table_once_to_write_and_once_to_report(
    spark, store, as_if_large, monkeypatch
):
    loading.append_new_posts(
        make_df(spark, "raw_records", [record(n, n) for n in range(1000)]), store
    )
    scan_counts, original_commit = [], store.commit

    def commit_with_scan_count(table_change, *other_changes):
        scan_counts.append(count_scanned_rows(table_change.rows))
        return original_commit(table_change, *other_changes)

    monkeypatch.setattr(store, "commit", commit_with_scan_count)
    merged_df = loading.upsert_latest(
        make_df(spark, "raw_records", [record(1, 0, term="new"), record(2, 1000)]),
        store,
    )
    assert (
        1000 < scan_counts[0] < 1100
        and 1000 < count_scanned_rows(merged_df) < 1100
        and measure_shuffle_bytes(merged_df) == 0
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_upsert_preserves_edge_case_rows_regardless_of_filter_selectivity(
    spark, store, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    unchanged_id, untouched_id = 10**9, 2 * 10**9
    existing_records = [
        record(n, n, batch_id=7, gpa="0")
        for n in [*range(100), *range(unchanged_id, unchanged_id + 20), untouched_id]
    ]
    loading.append_new_posts(
        make_df(spark, "raw_records", existing_records), store, trace=("batch_id",)
    )
    store.commit(
        applicants(store).appending(
            make_df(spark, "applicants", [dict(term="no id"), dict(p_id=100)])
        )
    )
    before = {
        row.p_id: row.asDict()
        for row in store.read("applicants").drop("id_range").collect()
    }
    update = record(2, 0, hour=1, gpa="0", comments=None)
    invalid_records = [record(n, n, gpa="bad") for n in range(10, 60)]
    incoming_records = [
        record(1, 0),
        update,
        update,
        record(3, 1, gpa="-0"),
        record(4, unchanged_id, gpa="0"),
        record(5, None),
        *invalid_records,
    ]

    merged_df = loading.upsert_latest(
        make_df(spark, "raw_records", [*incoming_records, record(6, 200, gpa="0")]),
        store,
    )
    after = before | {
        0: before[0] | {"comments": None},
        200: before[1] | {"p_id": 200, "batch_id": None},
    }
    actions = {0: "updated", 1: "unchanged", unchanged_id: "unchanged", 200: "inserted"}
    expected = [
        post | {"action": actions.get(p_id, "kept")} for p_id, post in after.items()
    ]
    assert_same_rows(merged_df, expected)
    assert_same_rows(applicants(store).read(), after.values())
    assert str(merged_df.filter("p_id = 1").first().gpa) == "0.0"
    assert_same_rows(
        loading.upsert_latest(make_df(spark, "raw_records", []), store).drop("action"),
        after.values(),
    )


@pytest.mark.parametrize("job", [loading.strict_batch_load, pulls.incremental_pull])
def test_small_load_triggers_few_spark_jobs(spark, sample_tables, count_jobs, job):
    assert 0 < count_jobs(lambda: job(spark, sample_tables.folder)) <= 20


def test_recovery_inserts_posts_once_and_retains_unrecoverable_records(
    spark, store, tmp_path
):
    raw_records = [
        record(
            1,
            1,
            date_added=" Added on september 3, 2025\xa0",
            gpa=" 3,5",
            gre="n/a",
            grev=" None",
            term="Fall",
        ),
        record(2, 1, date_added="2025-09-04"),
        record(3, 2, date_added="2025-02-30"),
        record(4, None),
    ]
    folder = Tables.write(tmp_path / "tables", raw_records=raw_records).folder
    for expected_outcomes in (["recovered", "repeated_id"], ["known_id", "known_id"]):
        outcomes = collect_sorted_tuples(
            recovery.recover_quarantined_records(spark, folder, store.path),
            "record_no",
            "outcome",
        )
        assert [outcome for _, outcome in outcomes] == [
            *expected_outcomes,
            "bad_date",
            "no_id",
        ]
        posts_df = (
            reopen_store(store)
            .read("applicants")
            .selectExpr("p_id", "string(date_added)", "gpa", "gre", "term")
        )
        assert collect_sorted_tuples(posts_df) == [(1, "2025-09-03", 3.5, -1.0, "Fall")]
    unrecoverable_df = reopen_store(store).read("unrecoverable_records")
    assert collect_sorted_tuples(unrecoverable_df, "record_no", "reason") == [
        (3, "bad_date"),
        (4, "no_id"),
    ]


def test_name_update_rollout_overwrites_previous_outputs(spark, store, awkward_tables):
    outputs = (
        "program_list",
        "university_list",
        "extended_name_rules",
        "updated_names",
    )
    snapshots = []
    for _ in range(2):
        name_updates.roll_out_name_updates(spark, awkward_tables.folder, store.path)
        snapshots.append(
            {
                dataset: collect_sorted_tuples(reopen_store(store).read(dataset))
                for dataset in outputs
            }
        )
    assert snapshots[0] == snapshots[1]
    assert {name for (name,) in snapshots[0]["university_list"]} >= canonical(
        awkward_tables, "university"
    )
    assert set(snapshots[0]["extended_name_rules"]) > set(awkward.RULES)
    assert len(snapshots[0]["updated_names"]) == len(awkward_tables["applicants"])
