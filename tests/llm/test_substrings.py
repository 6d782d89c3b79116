"""Tests for substring deduplication, checked against a brute-force sliding window implementation."""

import random

import pytest

from applytics.llm.substrings import deduplicate_substrings
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def assert_matches_brute_force(spark, rows, width, **options):
    result = deduplicate_substrings(
        make_corpus_df(spark, rows), width, **options
    ).collect()
    assert sort_tuples(tuple(row[:4]) for row in result) == sort_tuples(
        brute.remove_repeated_substrings(rows, width)
    )
    return result


@pytest.mark.parametrize("width", [1, 7, 8])
def test_handles_overlapping_repeats_with_small_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, generate_text(rng.randrange(60), doc_id, n_different=3))
        for doc_id in rng.sample(range(500), 80)
    ]
    words_by_id = {doc_id: text.split() for doc_id, text in rows}
    for row in assert_matches_brute_force(spark, rows, width, bundle_bytes=1000):
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= width
            assert (
                words_by_id[row.doc_id][start : start + length]
                == words_by_id[source_id][source_start : source_start + length]
            )


def test_removes_50_word_but_not_49_word_repeats_at_every_block_offset(spark):
    rows = []
    for offset in range(26):
        for length in (49, 50):
            passage = generate_text(length, f"{offset} {length}")
            rows += [
                (len(rows), f"{generate_text(offset, len(rows))} {passage} a"),
                (len(rows) + 1, f"b {passage} c"),
            ]
    assert (
        sum(row.n_removed for row in assert_matches_brute_force(spark, rows, 50))
        == 26 * 50
    )


def test_repeat_is_maximally_extended_and_attributed_to_earliest_document(spark):
    passage = generate_text(137, "shared")
    rows = [
        (doc_id, f"{generate_text(doc_id % 31, doc_id)} <{doc_id} {passage} {doc_id}>")
        for doc_id in range(5, 305)
    ]
    repeats = dict(
        collect_sorted_tuples(
            deduplicate_substrings(make_corpus_df(spark, rows), bundle_bytes=20_000),
            "doc_id",
            "repeats",
        )
    )
    assert repeats == {
        doc_id: [(doc_id % 31 + 1, 137, 5, 6)] * (doc_id > 5) for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(generate_text(60, 0), 250_000),
            (8, f"{generate_text(60, 1)} " * 3),
        ],
        [],
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows, 50)
