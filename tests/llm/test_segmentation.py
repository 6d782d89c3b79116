"""Tests for segmentation sampling, checked against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from applytics.llm.lattice import Vocabulary
from applytics.llm.segmentation import decode_ids, sample_segmentations
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    get_vocabulary_path,
)
from tests.support import collect_sorted_tuples

ALPHA = 0.2


@pytest.fixture(scope="module")
def model_path():
    return get_vocabulary_path("piece_bpe_32k.model")


def enumerate_segmentations(model_path, text):
    """Return the probability of each segmentation of ``text``, which must contain only in-vocabulary characters."""
    tokenizer = SentencePieceProcessor(model_file=model_path)
    log_probs = Vocabulary(model_path).log_probs

    def segment(suffix):
        splits = (
            (tokenizer.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (head, *ids)
                for head, tail in splits
                if head != tokenizer.unk_id()
                for ids in segment(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, model_path
):
    expected = enumerate_segmentations(model_path, "in the")
    rows = sample_segmentations(
        make_corpus_df(spark, [(1, "in the")]),
        model_path,
        len(expected) + 3,
        alpha=ALPHA,
    ).collect()
    assert sorted(row.sample for row in rows) == list(range(1, len(expected) + 1))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, model_path):
    n_rows = 12_000
    probs = enumerate_segmentations(model_path, "to be")
    docs = spark.range(n_rows).selectExpr("id AS doc_id", "'to be' AS text")
    frequencies = Counter()
    estimates = defaultdict(float)
    for row in sample_segmentations(docs, model_path, 3, alpha=ALPHA).collect():
        frequencies[row.sample, tuple(row.ids)] += 1 / n_rows
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / n_rows
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert (
            frequencies[1, ids],
            frequencies[2, ids],
            estimates[ids],
        ) == pytest.approx((prob, second_draw_prob, prob), abs=0.015)


def test_samples_depend_only_on_row_and_seed(spark, model_path):
    rows = [
        (doc_id, "unsplittable lamplighters " * (20 + doc_id % 5))
        for doc_id in range(20)
    ]

    def collect_samples(input_rows, partitions, seed=0):
        return collect_sorted_tuples(
            sample_segmentations(
                make_corpus_df(spark, input_rows, partitions=partitions),
                model_path,
                3,
                seed=seed,
            )
        )

    all_samples = collect_samples(rows, 3)
    assert len({tuple(row[2]) for row in all_samples}) == 60
    assert (
        collect_samples(rows[::-1][:7], 5)
        == all_samples[-21:]
        != collect_samples(rows[-7:], 5, seed=1)
    )


def test_edge_case_rows_round_trip(spark, model_path):
    rows = make_edge_case_rows("  Two  blanks,\ta ﬁne 𝔘nknown \r\n")
    samples_df = sample_segmentations(
        make_corpus_df(spark, rows), model_path
    ).withColumn("text", decode_ids("ids", model_path))
    actual = samples_df.collect()
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, sample_no, text or "")
        for doc_id, text in rows
        for sample_no in ((1, 2) if text else (1,))
    ]
    assert sort_tuples(
        (row.doc_id, row.sample, row.text) for row in actual
    ) == sort_tuples(expected)
    assert all(
        row.round_trip and tokenizer.decode(row.ids) == row.text for row in actual
    )
    assert all(
        -math.inf < row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
        for row in actual
    )


def test_decodes_ids_encoded_by_sentencepiece(spark, model_path):
    ids = SentencePieceProcessor(model_file=model_path).encode(
        " Größe 雾", add_bos=True, add_eos=True
    )
    ids_df = spark.createDataFrame(
        [(ids,), ([None, *ids],), ([],), (None,)], "ids array<int>"
    )
    assert collect_sorted_tuples(ids_df, decode_ids("ids", model_path)) == [
        (None,),
        ("",),
        (" Größe 雾",),
        (" Größe 雾",),
    ]


def test_empty_input_returns_empty_result(spark, model_path):
    assert sample_segmentations(make_corpus_df(spark, []), model_path).isEmpty()
