"""Tests for BM25 search, checked against brute-force scoring of every document for every item."""

import random

import pyarrow as pa
import pytest

from applytics.llm import lexical
from applytics.llm.lexical import IndexConfig, LexicalIndex, rank_documents, write_index
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def assert_matches_brute_force(spark, index, docs, items, k, **options):
    actual = collect_sorted_tuples(
        rank_documents(index, make_corpus_df(spark, items, "item_id"), k, **options)
    )
    expected = brute.rank_documents_bm25(
        docs, items, k, index.indexing.k1_tenths, index.indexing.b_pct
    )
    assert sort_tuples(row[:4] for row in actual) == sort_tuples(expected)
    assert all(score <= upper_bound for *_, score, upper_bound in actual)


@pytest.mark.parametrize(
    "indexing",
    [IndexConfig(), IndexConfig(k1_tenths=0, b_pct=100, sketch_width=3, n_hashes=1)],
)
def test_ranks_are_exact_regardless_of_sketch_block_and_pass_sizes(
    spark, tmp_path, indexing
):
    rng = random.Random(1)
    docs = [
        (doc_id, generate_text(rng.randrange(80), doc_id % 150, 300))
        for doc_id in rng.sample(range(9000), 400)
    ]
    items = [
        (item_id, generate_text(1 + item_id, f"item {item_id}", 330).upper())
        for item_id in range(20)
    ]
    write_index(
        make_corpus_df(spark, docs),
        str(tmp_path / "index"),
        indexing,
        block_bytes=20_000,
    )
    loaded_index = LexicalIndex.read(spark, str(tmp_path / "index"))
    assert_matches_brute_force(spark, loaded_index, docs, items, 7, terms_per_pass=99)


def test_breaks_ties_between_duplicates_by_lowest_doc_id(spark, tmp_path, as_if_large):
    docs = [
        (doc_id * 37 % 601, "same words" if doc_id % 3 else generate_text(9, doc_id))
        for doc_id in range(600)
    ]
    index = write_index(
        make_corpus_df(spark, [(None, "same words"), *docs]),
        str(tmp_path / "index"),
        block_bytes=30_000,
    )
    assert_matches_brute_force(
        spark, index, [(None, "same words"), *docs], [(1, "Same, same!")], 10
    )


def test_waves_partition_blocks_and_score_thresholds_preserve_ties(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical, "WAVE_GROWTH", 2)
    docs = [
        (
            doc_id * 37 % 601,
            "same words" if doc_id % 3 else generate_text(30, doc_id, 200),
        )
        for doc_id in range(600)
    ]
    index = write_index(
        make_corpus_df(spark, docs, partitions=8), str(tmp_path / "index")
    )
    wave_sizes = [
        wave_df.count() for wave_df in lexical._split_into_waves(index.blocks)
    ]
    assert (
        len(wave_sizes) > 1
        and all(wave_sizes)
        and sum(wave_sizes) == index.blocks.count()
    )
    items = [
        (0, "same"),
        (1, "absent"),
        *((item_id, generate_text(item_id, item_id, 200)) for item_id in range(2, 9)),
    ]
    assert_matches_brute_force(spark, index, docs, items, 10)


@pytest.mark.parametrize(
    "has_docs, has_items", [(True, True), (True, False), (False, True)]
)
def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path, has_docs, has_items):
    docs, items = (
        make_edge_case_rows(generate_text(20, 0), 400_000) * has_rows
        for has_rows in (has_docs, has_items)
    )
    assert_matches_brute_force(
        spark,
        write_index(make_corpus_df(spark, docs), str(tmp_path / "index")),
        docs,
        items,
        10,
    )


def test_upper_bounds_prune_most_documents_before_exact_scoring():
    docs = pa.record_batch(
        {
            "doc_id": range(3000),
            "text": [generate_text(150, doc_id) for doc_id in range(3000)],
        }
    )

    def rank_top_k(min_score):
        query_terms = {
            "query": [0] * 8,
            "term": generate_text(8, "item").split(),
            "weight": [3500] * 8,
            "floor": [min_score] * 8,
        }
        ranker = lexical._TopKRanker(pa.table(query_terms), IndexConfig(), k=10)
        for block in lexical._pack_blocks(
            [docs], IndexConfig(), 3000, 450_000, 1 << 20
        ):
            ranker.take_in(lexical._IndexBlock(block.to_struct_array()[0]))
        return ranker.leaders()["score"].to_pylist(), ranker.n_rescored

    scores, n_rescored = rank_top_k(min_score=1)
    assert len(scores) == 10 and n_rescored < 300
    best_scores, n_rescored_with_threshold = rank_top_k(min_score=scores[0])
    assert (
        best_scores == [scores[0]] * scores.count(scores[0])
        and n_rescored_with_threshold < n_rescored
    )
