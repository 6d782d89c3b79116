"""Tests on a synthetic 20 MB text, far larger than any processing chunk, with the content to detect at the very end."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    right,
    sequence,
    size,
    transform,
    when,
)

from applytics.llm import queries
from applytics.llm.decontamination import build_contamination_report
from applytics.llm.jaccard import cluster_near_duplicates
from applytics.llm.pii import sanitize
from applytics.llm.substrings import deduplicate_substrings
from applytics.llm.token_files import read_tokens, write_tokens
from tests.llm.corpora import make_corpus_df, generate_text, get_vocabulary_path
from tests.support import collect_sorted_tuples

ENDING = f"{generate_text(60, 'ending')} q@mail.example"
N_WORDS = 1_000_000


@pytest.fixture(scope="module")
def docs(spark):
    words = transform(
        sequence(lit(1), lit(N_WORDS)),
        lambda n: concat(lit("internationality"), n % 1000),
    )
    body = when(col("id") == 1, concat(array_join(words, " "), lit(" "))).otherwise("")
    return (
        spark.range(2, numPartitions=2)
        .select("id", concat(body, lit(ENDING)))
        .toDF("doc_id", "text")
    )


def test_counts_distinct_shingles(docs):
    assert collect_sorted_tuples(cluster_near_duplicates(docs)) == [
        (0, 57, 0, 0),
        (1, 1000 + 61, 1, 0),
    ]


def test_removes_duplicate_substrings(docs):
    assert collect_sorted_tuples(
        deduplicate_substrings(docs, 50), "doc_id", "n_words", "n_removed"
    ) == [(0, 61, 0), (1, N_WORDS + 61, 61)]


def test_detects_benchmark_contamination(spark, docs):
    report_df = build_contamination_report(
        docs, make_corpus_df(spark, [(7, ENDING)], "item_id")
    )
    assert collect_sorted_tuples(report_df, "doc_id", "closest_item", "edits") == [
        (0, 7, 0),
        (1, 7, 0),
    ]


def test_redacts_pii(docs):
    assert (
        collect_sorted_tuples(sanitize(docs), right("text", lit(8)), size("spans"))
        == [(" [EMAIL]", 1)] * 2
    )


def test_tokenizes_without_truncation(spark, docs, tmp_path):
    write_tokens(
        docs,
        str(tmp_path / "tokens"),
        get_vocabulary_path(queries.WORD_TOKENIZER),
        end_id=2,
    )
    tokens_df = read_tokens(spark, str(tmp_path / "tokens"))
    short_row, long_row = collect_sorted_tuples(
        tokens_df, "n_tokens", F.slice("ids", -100, 100)
    )
    assert long_row[0] > N_WORDS and long_row[1] == short_row[1]
