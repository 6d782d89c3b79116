"""Tests for sharding by balanced label propagation: shard balance, contiguous slots and edge cut size."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from applytics.llm.sharding import assign_shards, find_cut_links, link_exact_duplicates
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def group_by_shard(assignments_df):
    """Group rows by shard and assert that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_duplicates_are_colocated_in_balanced_shards_regardless_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(5 + (seed := min(doc_id, 300 + doc_id % 70)) % 40, seed))
        for doc_id in range(600)
    ]
    docs = make_corpus_df(spark, rows)
    repartitioned_docs = make_corpus_df(spark, rows[::-1], partitions=5)
    result = assign_shards(docs, link_exact_duplicates(docs))
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(result).values()
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(len(text) for _, text in rows) + 1
    )
    assert (
        link_exact_duplicates(docs).count() == 230
        and find_cut_links(result, link_exact_duplicates(docs)).isEmpty()
    )
    assert collect_sorted_tuples(
        assign_shards(repartitioned_docs, link_exact_duplicates(repartitioned_docs))
    ) == collect_sorted_tuples(result)


def test_communities_are_colocated_when_all_shards_are_at_capacity(spark):
    rng = random.Random(6)
    edges = [
        (doc_id, doc_id // 12 * 12 + rng.randrange(12))
        for doc_id in range(480)
        for _ in range(2)
    ]
    links = spark.createDataFrame(
        [*edges, (None, 1), (1, 9999)], "doc_id long, other_id long"
    )
    docs = make_corpus_df(spark, [(doc_id, "x") for doc_id in range(481)])
    result = assign_shards(docs, links, 4, balance="rows", max_passes=6)
    assert sorted(map(len, group_by_shard(result).values())) == [120, 120, 120, 121]
    assert find_cut_links(result, links).count() < 0.25 * len(edges)


def test_duplicate_groups_are_colocated_when_every_document_has_duplicates(spark):
    rows = [
        (doc_id, generate_text(20 + doc_id % 400 % 60, doc_id % 400))
        for doc_id in range(4000)
    ]
    shards = group_by_shard(
        assign_shards(docs := make_corpus_df(spark, rows), link_exact_duplicates(docs))
    )
    assert (
        sum(
            len({row.text_crc32 for row in shard_rows})
            for shard_rows in shards.values()
        )
        <= 400 + 7
    )
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.005)


def test_finds_minimum_bisection_of_small_graph(spark):
    edges = [
        *combinations((1, 4, 5, 8, 9), 2),
        *combinations((0, 2, 3, 6, 7), 2),
        (0, 9),
        (1, 7),
    ]
    links = spark.createDataFrame(edges, "doc_id long, other_id long")
    result = assign_shards(
        make_corpus_df(spark, [(doc_id, "x") for doc_id in range(12)]),
        links,
        2,
        balance="rows",
    )
    min_cut = min(
        sum((src in half) != (dst in half) for src, dst in edges)
        for half in combinations(range(12), 6)
    )
    assert find_cut_links(result, links).count() == min_cut and list(
        map(len, group_by_shard(result).values())
    ) == [6, 6]


def test_splits_duplicate_group_that_exceeds_shard_capacity(spark, as_if_large):
    docs = make_corpus_df(
        spark,
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}")
            for doc_id in range(960)
        ],
    )
    shards = group_by_shard(assign_shards(docs, link_exact_duplicates(docs)))
    assert [len(shards[shard]) for shard in range(8)] == [120] * 8
    assert (
        max(
            sum(row.doc_id % 3 == 0 for row in shard_rows)
            for shard_rows in shards.values()
        )
        == 120
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows("the same"), []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    docs = make_corpus_df(spark, rows)
    shards = group_by_shard(assign_shards(docs, link_exact_duplicates(docs)))
    expected = (
        (doc_id, len(text_bytes := (text or "").encode()) + 1, zlib.crc32(text_bytes))
        for doc_id, text in rows
    )
    assert sort_tuples(
        row[:3] for shard_rows in shards.values() for row in shard_rows
    ) == sort_tuples(expected)
    assert set(shards) <= set(range(8))
