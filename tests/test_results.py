"""Compare each job that has an exact result with its SQL or brute-force reference implementation."""

import importlib
import importlib.util

import pytest

from applytics.catalog import discover_jobs
from applytics.operators import naming
from tests.brute import basics, names, pages, pulls, refresh, uploads
from tests.support import assert_same_rows

JOBS = discover_jobs()

# These jobs have no exact expected result; test_estimates, test_learning and test_scorecard check their guarantees.
INEXACT_JOBS = {
    "acceptance_calibration",
    "acceptance_model",
    "analysis_report",
    "approx_distinct_names",
    "approx_score_quantiles",
    "estimate_missing_gpa",
    "fast_fuzzy_match",
    "frequent_name_pairs",
    "gpa_reporting_bias",
    "learned_name_resolver",
    "review_sample",
}

# Together, these jobs cover every operator that has a separate code path for large data.
JOBS_WITH_LARGE_DATA_PATHS = [
    "accepted_score_quartiles",
    "alias_chain_resolution",
    "double_posts",
    "edit_distance_match",
    "gpa_standing",
    "key_conflicts",
    "listing_order_breaks",
    "pull_summaries",
    "school_program_acceptance",
    "standardize_files_to_jsonl",
    "status_history",
    "stream_status_changes",
    "university_spelling_clusters",
    "upsert_latest_records",
    "watchlist_acceptances",
]

# These jobs also run on the sample tables, regardless of which datasets are used for the other jobs.
MAIN_JOBS = [
    "analysis_scorecard",
    "archive_to_scorecard",
    "full_scrape_to_json",
    "incremental_pull",
    "recover_quarantined_records",
    "standardize_files_to_jsonl",
    "stream_scorecard",
    "strict_batch_load",
    "upsert_latest_records",
]


def compute_expected_rows(name, tables):
    sql_module = f"{JOBS[name].__module__}_sql"
    statements = (
        vars(importlib.import_module(sql_module))
        if importlib.util.find_spec(sql_module)
        else {}
    )
    if name.upper() in statements:
        return tables.sql(statements[name.upper()])
    module = next(
        module
        for module in (basics, pages, pulls, names, uploads, refresh)
        if hasattr(module, name)
    )
    return list(getattr(module, name)(tables))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - INEXACT_JOBS))
def test_job_returns_expected_rows(spark, tables, name):
    assert_same_rows(
        JOBS[name](spark, tables.folder), compute_expected_rows(name, tables)
    )


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_main_job_returns_expected_rows_on_sample_tables(spark, sample_tables, name):
    assert_same_rows(
        JOBS[name](spark, sample_tables.folder),
        compute_expected_rows(name, sample_tables),
    )


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_DATA_PATHS)
def test_large_data_paths_return_expected_rows(
    spark, awkward_tables, as_if_large, name
):
    assert_same_rows(
        JOBS[name](spark, awkward_tables.folder),
        compute_expected_rows(name, awkward_tables),
    )


def test_common_and_rare_spellings_are_joined_separately(
    spark, awkward_tables, configure, monkeypatch, capsys
):
    monkeypatch.setattr(naming, "COMMON_SPELLINGS", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "3000"})
    result_df = JOBS["school_program_acceptance"](spark, awkward_tables.folder)
    result_df.explain()
    assert "Union" in capsys.readouterr().out
    assert_same_rows(
        result_df, compute_expected_rows("school_program_acceptance", awkward_tables)
    )


def test_edge_case_tables_yield_rows_for_every_exact_job(awkward_tables):
    assert [
        name
        for name in JOBS.keys() - INEXACT_JOBS
        if not compute_expected_rows(name, awkward_tables)
    ] == []
