"""Tests for the Jaccard similarity join and its R-tree, checked against brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from applytics.llm.bundles import BundledCorpus
from applytics.llm.cliques import find_cliques
from applytics.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from applytics.llm.prefixes import with_pivots
from applytics.llm.rtree import PackedRTree
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def generate_near_duplicates(seed):
    """Generate groups where each text is a small edit of an earlier one, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for n_words in (2, 5, 12, 30, 45, 80, 170, 400):
        variants = [generate_text(n_words, n_words).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(3)] = generate_text(
                rng.randrange(2 + n_words // 15), rng.random()
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("n_points", [1, 8, 9, 300])
def test_rtree_yields_exactly_the_pairs_within_similarity_bound(n_points):
    rng = np.random.default_rng(n_points)
    points = rng.poisson(rng.uniform(1, 30, (n_points, 1)), (n_points, 6)) + 1
    actual = [
        sorted(pair)
        for batch in PackedRTree(points).candidate_pairs(Fraction(3, 4))
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        [i, j]
        for i, j in combinations(range(n_points), 2)
        if 4 * np.minimum(points[i], points[j]).sum()
        >= 3 * np.maximum(points[i], points[j]).sum()
    ]


@pytest.mark.parametrize("left_share", [0, 0.02, 0.5])
def test_bipartite_rtree_yields_only_cross_side_pairs(left_share):
    rng = np.random.default_rng(5)
    points = rng.poisson(rng.uniform(1, 30, (300, 1)), (300, 6)) + 1
    is_left = rng.random(300) < left_share

    def collect_pairs(tree):
        return sorted(
            sorted(pair)
            for batch in tree.candidate_pairs(Fraction(3, 4))
            for pair in zip(*batch)
        )

    cross_pairs = [
        [i, j]
        for i, j in collect_pairs(PackedRTree(points))
        if is_left[i] != is_left[j]
    ]
    assert collect_pairs(PackedRTree(points, is_left)) == cross_pairs


def test_clique_excludes_only_nodes_that_could_fall_below_threshold(spark):
    # Two texts that each have 5 of 90 words replaced have a Jaccard similarity of at least 80/100.
    original = " ".join(f"word{i}" for i in range(90))
    rows = [
        (node, 1, 0, apply_random_edits(original, {0: 5, 1: 6}.get(node, 0), node))
        for node in range(40)
    ]
    rows += [(node, 1, 1, generate_text(90, node)) for node in range(40, 50)]
    nodes_df = spark.createDataFrame(
        rows, "node long, n_rows long, crowd long, text string"
    )
    assert collect_sorted_tuples(find_cliques(nodes_df, 1, Fraction(4, 5)), "node") == [
        (node,) for node in range(40) if node != 1
    ]


def test_counts_each_edge_once_within_between_and_outside_cliques(spark):
    originals = (
        generate_text(150, "crowd"),
        apply_random_edits(generate_text(150, "crowd"), 2, "variant"),
        generate_text(60, "another crowd"),
    )
    texts = [
        apply_random_edits(originals[n % 3], (1, 1, 1, 2, 3)[n % 5], n)
        for n in range(240)
    ]
    rows = list(enumerate(texts + texts[::7]))
    result_df = cluster_near_duplicates(make_corpus_df(spark, rows), slab_bytes=30_000)
    assert collect_sorted_tuples(result_df) == sort_tuples(
        brute.compute_jaccard_components(rows, 5, 0.8)
    )


@pytest.mark.parametrize(
    "width, threshold, slab_bytes",
    [(4, 0.85, 1 << 20), (5, 0.8, 6000), (1, 0.4, 20_000)],
)
def test_clusters_and_edge_counts_are_exact_regardless_of_partitioning(
    spark, width, threshold, slab_bytes
):
    rows = generate_near_duplicates(width)
    result_df = cluster_near_duplicates(
        make_corpus_df(spark, rows),
        width,
        threshold,
        bundle_bytes=20_000,
        slab_bytes=slab_bytes,
    )
    assert collect_sorted_tuples(result_df) == sort_tuples(
        brute.compute_jaccard_components(rows, width, threshold)
    )


def test_handles_skewed_groups_of_exact_and_near_duplicates_without_broadcast(
    spark, as_if_large
):
    rows = [
        (
            doc_id,
            f"{generate_text(60, doc_id % 3 or doc_id)} {doc_id * (doc_id % 3 == 1)}",
        )
        for doc_id in range(300)
    ]
    result_df = cluster_near_duplicates(make_corpus_df(spark, rows), slab_bytes=40_000)
    assert collect_sorted_tuples(result_df) == sort_tuples(
        brute.compute_jaccard_components(rows, 5, 0.8)
    )


@pytest.mark.parametrize("own_words", [100, 14])
def test_prefix_filter_prunes_documents_sharing_only_a_footer(spark, own_words):
    rows = [
        (n, f"{generate_text(own_words, n, 10**9)} {generate_text(100, 'footer')}")
        for n in range(1500)
    ]
    rows += [(1500, f"so {rows[7][1]}")]
    bundles = BundledCorpus.deal(
        make_corpus_df(spark, rows).selectExpr(
            "doc_id", "text", "xxhash64(text) AS text_hash"
        )
    )
    pivots_df = with_pivots(bundles, 5, Fraction(4, 5))
    assert collect_sorted_tuples(pivots_df.filter("size(pivots) > 0"), "doc_id") == [
        (7,),
        (1500,),
    ]


def test_duplicate_rows_are_distributed_across_bundles(spark):
    rows = [
        *[(None, generate_text(50, "same"))] * 300,
        *((n, f"{generate_text(50, n % 9 or 'same')} {n}") for n in range(30)),
    ]
    docs_df = make_corpus_df(spark, rows).select("doc_id", "text")
    assert max(
        collect_sorted_tuples(
            BundledCorpus.deal(docs_df, 10_000).rows.groupBy("bundle").count(), "count"
        )
    ) < (60,)
    assert collect_sorted_tuples(
        cluster_near_duplicates(docs_df, bundle_bytes=10_000)
    ) == sort_tuples(brute.compute_jaccard_components(rows, 5, 0.8))


def test_handles_edge_case_rows_threshold_ties_and_case_folding(spark):
    words = generate_text(23, "tie").split()
    boundary_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:20]).upper()),
        (12, "É x"),
        (13, "é x"),
        (14, "é\tX"),
    ]
    rows = [
        *make_edge_case_rows(generate_text(80, 0)),
        *boundary_rows,
        (None, "only this"),
    ]
    actual = collect_sorted_tuples(
        cluster_near_duplicates(make_corpus_df(spark, rows), 4, 0.85)
    )
    assert actual == sort_tuples(brute.compute_jaccard_components(rows, 4, 0.85))
    assert {(11, 17, 10, 1), (12, 1, 12, 0), (14, 1, 13, 1), (None, 1, None, 0)} <= set(
        actual
    )


def test_clusters_near_duplicates_longer_than_chunk_size(spark):
    text = " ".join(f"word{i}" for i in range(110_000))
    assert collect_sorted_tuples(
        cluster_near_duplicates(
            make_corpus_df(spark, [(n, f"{text} {n}") for n in range(6)])
        )
    ) == [(n, 109_997, 0, 5) for n in range(6)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (None, "a b"),
            (7, "A  b"),
            (7, "A  b"),
            (9, "a b"),
            (3, "c"),
            (4, None),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (3, "c"),
        (4, None),
        (4, None),
        (5, ""),
        (7, "A  b"),
    ]


def test_handles_empty_table(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
