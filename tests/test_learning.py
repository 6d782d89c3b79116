"""Tests for the ML models: accuracy on held-out rows and absence of label leakage."""

import datetime
import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from applytics.learning import outcomes, resolver
from tests.brute.names import canonical
from tests.support import Tables, assert_same_rows, collect_sorted_tuples


def is_current(post):
    return post["date_added"] is not None and post["date_added"].year >= 2026


def is_earlier(post):
    return post["date_added"] is not None and post["date_added"].year < 2026


def test_acceptance_model_meets_auc_and_calibration_targets_without_label_leakage(
    spark, sample_tables, tmp_path
):
    posts = sample_tables["applicants"]
    probabilities = dict(
        collect_sorted_tuples(outcomes.acceptance_model(spark, sample_tables.folder))
    )
    accepted, rejected = (
        sorted(
            probabilities[post["p_id"]]
            for post in posts
            if is_current(post) and post["status"] == status
        )
        for status in ("Accepted", "Rejected")
    )
    auc = (
        fmean(
            bisect_left(rejected, probability) + bisect_right(rejected, probability)
            for probability in accepted
        )
        / 2
        / len(rejected)
    )
    assert auc >= 0.62
    assert fmean(accepted + rejected) == pytest.approx(
        len(accepted) / len(accepted + rejected), abs=0.03
    )

    masked_tables = Tables.write(
        tmp_path,
        applicants=[
            post if is_earlier(post) else dict(post, status=None) for post in posts
        ],
    )
    assert dict(
        collect_sorted_tuples(outcomes.acceptance_model(spark, masked_tables.folder))
    ) == pytest.approx(probabilities)


def test_gpa_estimates_beat_mean_baseline_without_label_leakage(
    spark, sample_tables, tmp_path
):
    posts = sample_tables["applicants"]
    estimates = dict(
        collect_sorted_tuples(
            outcomes.estimate_missing_gpa(spark, sample_tables.folder),
            "p_id",
            "estimated_gpa",
        )
    )
    posts_with_gpa = [post for post in posts if 0 < (post["gpa"] or 0) <= 4]
    train_mean = fmean(post["gpa"] for post in posts_with_gpa if is_earlier(post))
    actual, predicted = zip(
        *(
            (post["gpa"], estimates[post["p_id"]])
            for post in posts_with_gpa
            if is_current(post)
        )
    )
    assert math.dist(actual, predicted) <= 0.93 * math.dist(
        actual, [train_mean] * len(actual)
    )

    masked_tables = Tables.write(
        tmp_path,
        applicants=[
            post if is_earlier(post) else dict(post, gpa=1.0) for post in posts
        ],
    )
    assert dict(
        collect_sorted_tuples(
            outcomes.estimate_missing_gpa(spark, masked_tables.folder),
            "p_id",
            "estimated_gpa",
        )
    ) == pytest.approx(estimates)


def test_calibration_covers_all_current_decisions_and_is_accurate_in_large_buckets(
    spark, sample_tables
):
    statuses = [
        post["status"] for post in sample_tables["applicants"] if is_current(post)
    ]
    buckets = outcomes.acceptance_calibration(spark, sample_tables.folder).collect()
    assert sum(bucket.n_decided for bucket in buckets) == statuses.count(
        "Accepted"
    ) + statuses.count("Rejected")
    assert sum(
        bucket.n_decided * bucket.share_accepted for bucket in buckets
    ) == pytest.approx(statuses.count("Accepted"))
    for bucket in buckets:
        assert bucket.chance_from <= bucket.avg_p_accept <= bucket.chance_from + 0.1
        assert (
            bucket.n_decided < 500
            or abs(bucket.avg_p_accept - bucket.share_accepted) < 0.05
        )


def test_reporting_bias_is_small_when_gpa_is_missing_at_random(spark, sample_tables):
    report_df = outcomes.gpa_reporting_bias(spark, sample_tables.folder)
    expected_sql = """SELECT degree, status, count(*) AS n_entries, count(usable) AS n_reported, avg(usable) AS avg_reported
        FROM (SELECT *, if(gpa > 0 AND gpa <= 4, gpa, NULL) AS usable FROM applicants) GROUP BY ALL"""
    assert_same_rows(
        report_df.drop("avg_completed", "bias"), sample_tables.sql(expected_sql)
    )
    assert (
        max(
            abs(bias)
            for (bias,) in collect_sorted_tuples(
                report_df.filter("n_entries > 500"), "bias"
            )
        )
        < 0.02
    )


def test_reporting_bias_is_detected_when_low_gpas_are_unreported(spark, tmp_path):
    gpas = [2 + i % 21 / 10 for i in range(840)]
    posts = [
        dict(
            p_id=i,
            date_added=datetime.date(2025, 1, 1),
            gre=220 + 30 * gpa,
            gpa=gpa if is_reported else -1.0,
        )
        for i, gpa in enumerate(gpas)
        for is_reported in [gpa >= 3 or i % 10 == 0]
    ]
    [(bias,)] = collect_sorted_tuples(
        outcomes.gpa_reporting_bias(
            spark, Tables.write(tmp_path, applicants=posts).folder
        ),
        "bias",
    )
    expected_bias = fmean(post["gpa"] for post in posts if post["gpa"] > 0) - fmean(
        gpas
    )
    assert expected_bias > 0.4 and bias == pytest.approx(expected_bias, abs=0.02)


def test_every_post_gets_an_estimate_in_range(spark, tables):
    probabilities = collect_sorted_tuples(
        outcomes.acceptance_model(spark, tables.folder)
    )
    assert [p_id for p_id, _ in probabilities] == sorted(
        post["p_id"] for post in tables["applicants"] if is_current(post)
    )
    assert all(0 <= probability <= 1 for _, probability in probabilities)
    gpa_estimates = collect_sorted_tuples(
        outcomes.estimate_missing_gpa(spark, tables.folder)
    )
    expected_gpas = sorted(
        (post["p_id"], post["gpa"] if 0 < (post["gpa"] or 0) <= 4 else None)
        for post in tables["applicants"]
    )
    assert [row[:2] for row in gpa_estimates] == expected_gpas and all(
        0 <= row[2] <= 4 for row in gpa_estimates
    )


def test_models_handle_empty_and_single_row_training_sets(spark, tmp_path):
    current_post = dict(
        p_id=1, date_added=datetime.date(2026, 1, 1), status="Rejected", gpa=2.0
    )
    no_training_folder = Tables.write(
        tmp_path / "none", applicants=[current_post]
    ).folder
    assert collect_sorted_tuples(
        outcomes.acceptance_model(spark, no_training_folder)
    ) == [(1, 0.5)]
    assert collect_sorted_tuples(
        outcomes.estimate_missing_gpa(spark, no_training_folder)
    ) == [(1, 2.0, None)]

    training_post = dict(
        p_id=2, date_added=datetime.date(2025, 12, 31), status="Accepted", gpa=3.5
    )
    one_training_row_folder = Tables.write(
        tmp_path / "one", applicants=[current_post, training_post]
    ).folder
    assert collect_sorted_tuples(
        outcomes.acceptance_model(spark, one_training_row_folder)
    ) == [(1, 1.0)]
    assert collect_sorted_tuples(
        outcomes.estimate_missing_gpa(spark, one_training_row_folder)
    ) == [(1, 2.0, 3.5), (2, 3.5, 3.5)]


def predict_with_corrupted_labels(spark, tables, folder):
    """Return (held-out row, prediction) pairs, corrupting the held-out labels in the input to expose leakage."""
    labels = tables["name_labels"]
    corrupted_labels = [
        (
            dict(row, true_program="Leak", true_university="Leak")
            if row["held_out"]
            else row
        )
        for row in labels
    ]
    input_tables = Tables.write(
        folder,
        name_labels=corrupted_labels,
        canon_lines=tables["canon_lines"],
        name_rules=tables["name_rules"],
    )
    predictions = sorted(
        resolver.learned_name_resolver(spark, input_tables.folder).collect()
    )
    held_out = sorted(
        (row for row in labels if row["held_out"]), key=lambda row: row["label_id"]
    )
    assert [row.label_id for row in predictions] == [
        row["label_id"] for row in held_out
    ]
    return list(zip(held_out, predictions))


def test_resolver_predicts_only_known_names(spark, tables, tmp_path):
    pairs = predict_with_corrupted_labels(spark, tables, tmp_path)
    for kind, default_name in resolver.DEFAULT_NAMES.items():
        training_names = {
            row[f"true_{kind}"] for row in tables["name_labels"] if not row["held_out"]
        } - {None}
        assert {predicted[kind] for _, predicted in pairs} <= canonical(
            tables, kind
        ) | training_names | {default_name}


def test_resolver_meets_minimum_accuracy_on_held_out_texts(
    spark, sample_tables, tmp_path
):
    pairs = predict_with_corrupted_labels(spark, sample_tables, tmp_path)
    for kind, min_accuracy in (("program", 0.92), ("university", 0.88)):
        label_prediction_pairs = (
            (row[f"true_{kind}"], predicted[kind]) for row, predicted in pairs
        )
        assert (
            fmean(
                label == name
                for label, name in label_prediction_pairs
                if label is not None
            )
            >= min_accuracy
        )


def test_resolver_handles_typos_despite_frequent_aliases_and_programs_with_commas(
    spark, tmp_path, as_if_large
):
    school = "Zarvane Memorial University"
    program = "Law, Art, Tea, Oceanography and Palaeoclimatology"
    training_examples = [
        (f"Law, {alias}", False) for alias in ("Zarv", "Old Zed", "Big Z") * 9
    ]
    held_out_examples = [
        ("Law, Zarvane Memoral University", True),
        (f"{program}, Zarv", True),
    ]
    labels = [
        dict(
            label_id=label_id,
            program_text=text,
            held_out=held_out,
            true_program="Law",
            true_university=school,
        )
        for label_id, (text, held_out) in enumerate(
            [*held_out_examples, *training_examples]
        )
    ]
    folder = Tables.write(
        tmp_path, name_labels=labels, canon_lines=[dict(kind="program", line=program)]
    ).folder
    assert collect_sorted_tuples(resolver.learned_name_resolver(spark, folder)) == [
        (0, "Law", school),
        (1, program, school),
    ]
