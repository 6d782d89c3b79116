"""Tests that sketches, approximate matching and sampling stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from applytics.plans import distributions, name_audits, names
from applytics.schemas import SCORES
from tests.brute import names as brute
from tests.brute.basics import group_rows
from tests.support import Tables, collect_sorted_tuples


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for post in tables["applicants"]:
        for score in SCORES:
            if post[score] is not None and (
                post[score] > 0 or (score, post[score]) == ("gre_aw", 0)
            ):
                groups[post["term"], score].append(post[score])
    rows = collect_sorted_tuples(
        distributions.approx_score_quantiles(spark, tables.folder)
    )
    assert len(rows) == len(groups)
    for term, score, n_scores, *estimates in rows:
        values = groups[term, score]
        assert n_scores == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * n_scores + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * n_scores - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    pairs_by_year = defaultdict(list)
    for post in tables["applicants"]:
        if None not in (post["date_added"], post["program"], post["university"]):
            pairs_by_year[post["date_added"].year].append(
                (post["university"], post["program"])
            )
    rows, seen_pairs = (
        collect_sorted_tuples(
            distributions.approx_distinct_names(spark, tables.folder)
        ),
        set(),
    )
    assert [row[:2] for row in rows] == sorted(
        (year, len(pairs)) for year, pairs in pairs_by_year.items()
    )
    for year, _, *estimates in rows:
        seen_pairs |= set(pairs_by_year[year])
        exact_counts = [
            len(set(values))
            for values in (*zip(*pairs_by_year[year]), pairs_by_year[year], seen_pairs)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_sketches_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    posts = spark.range(200_000).selectExpr(
        "string(id % 150000) AS program",
        "'' AS university",
        "make_date(2020 + id div 100000, 1, 1) AS date_added",
    )
    estimates = []
    for subdir, df in (
        ("plain", posts),
        ("repeated", posts.sample(0.3, seed=1).union(posts).repartition(7)),
    ):
        df.write.parquet(str(tmp_path / subdir / "applicants.parquet"))
        estimates.append(
            collect_sorted_tuples(
                distributions.approx_distinct_names(spark, str(tmp_path / subdir)).drop(
                    "n_posts"
                )
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0][1] == pytest.approx(
        (2021, 1, 100_000, 100_000, 150_000), rel=0.03
    )


def test_frequent_pairs_are_exactly_those_meeting_min_support(spark, tables):
    pairs = ((post["program"], post["university"]) for post in tables["applicants"])
    counts = Counter(pair for pair in pairs if None not in pair)
    total = counts.total()
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if 500 * count >= total
    )
    assert (
        collect_sorted_tuples(distributions.frequent_name_pairs(spark, tables.folder))
        == expected
    )


def test_fast_fuzzy_match_has_high_recall(spark, tables):
    canonical_names = brute.canonical(tables, "university")
    spelling_counts = {
        text: count
        for text, count in brute.count_spellings(tables, "university").items()
        if text not in canonical_names
    }
    rows = collect_sorted_tuples(names.fast_fuzzy_match(spark, tables.folder))
    best_match_found = []
    assert [row[:2] for row in rows] == sorted(spelling_counts.items())
    for spelling, _, name, similarity in rows:
        assert name is None or (
            name in canonical_names
            and similarity == brute.similarity(name, spelling) >= 0.86
        )
        best_score = max(
            (score for score, _ in brute.candidates(tables, "university", spelling)),
            default=0,
        )
        if best_score >= 0.86:
            best_match_found.append(similarity == best_score)
    assert best_match_found.count(False) <= 0.02 * len(best_match_found)


def test_review_sample_draws_up_to_five_renamed_posts_per_name(spark, tables):
    named_posts = (
        post
        for post in tables["applicants"]
        if post["llm_generated_university"] not in brute.PLACEHOLDERS
    )
    renamed_posts = (
        post
        for post in named_posts
        if post["university"] not in (None, post["llm_generated_university"])
    )
    posts_by_name = group_rows(renamed_posts, "llm_generated_university")
    samples_by_name = group_rows(
        name_audits.review_sample(spark, tables.folder).collect(), "model_name"
    )
    assert samples_by_name.keys() == posts_by_name.keys()
    for name, posts in posts_by_name.items():
        assert (
            sorted(row.draw_no for row in samples_by_name[name])
            == [1, 2, 3, 4, 5][: len(posts)]
        )
        sampled_posts = {
            (row.p_id, row.university, row.n_renamed) for row in samples_by_name[name]
        }
        assert len(sampled_posts) == len(samples_by_name[name]) and sampled_posts <= {
            (post["p_id"], post["university"], len(posts)) for post in posts
        }


def test_review_sample_ignores_row_order_and_has_no_id_bias(spark, tmp_path):
    posts = [
        dict(
            p_id=p_id, university="typed", llm_generated_university=f"name {p_id % 200}"
        )
        for p_id in range(20_000)
    ]
    forward_sample, reversed_sample = (
        collect_sorted_tuples(
            name_audits.review_sample(
                spark,
                Tables.write(tmp_path / str(step), applicants=posts[::step]).folder,
            )
        )
        for step in (1, -1)
    )
    assert forward_sample == reversed_sample
    assert sum(row[3] for row in forward_sample) / len(forward_sample) == pytest.approx(
        10_000, rel=0.06
    )
