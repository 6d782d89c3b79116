"""Tests for the HMM language model, checked against path enumeration and the textbook forward-backward algorithm."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from applytics.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    score_texts,
    train_language_model,
    hash_words_to_symbols,
)
from applytics.llm.markov import END_SYMBOL, HiddenMarkovModel
from applytics.llm.words import TokenizedTexts
from applytics.sources.scratch import scratch_scope
from tests.llm import brute
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(n_states=3, n_classes=500, n_passes=1)


def make_random_chain(n_states, n_symbols):
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.random((n_states, n_states)) ** 6, rng.random((n_symbols, n_states)) ** 6
    ).normalized(1e-9)


def encode_symbols(text, n_classes=SMALL_TRAINING_CONFIG.n_classes):
    return [
        *hash_words_to_symbols(
            TokenizedTexts.split(pa.array([" ".join(brute.tokenize_lowercase(text))])),
            n_classes,
        ).tolist(),
        END_SYMBOL,
    ]


def assert_scores_match_brute_force(spark, training_rows, rows, **options):
    model = train_language_model(
        make_corpus_df(spark, training_rows), SMALL_TRAINING_CONFIG
    )
    word_counts = dict(collect_sorted_tuples(model.words, "word", "count"))

    def compute_score(text):
        symbols = encode_symbols(text)
        word_probs = (
            (word_counts.get(w, 0) + 1) / model.class_sizes[s]
            for w, s in zip(brute.tokenize_lowercase(text), symbols)
        )
        class_log_likelihood, *_ = brute.forward_backward(
            model.chain.transitions, model.chain.emissions, symbols
        )
        return class_log_likelihood + math.fsum(map(math.log10, word_probs))

    unigram_rows = brute.compute_unigram_scores(
        [text for _, text in training_rows], rows
    )
    column_names = ("doc_id", "n_tokens", "n_known", "base_score", "score")
    expected = (
        dict(zip(column_names, (*unigram_row, compute_score(text))))
        for unigram_row, (_, text) in zip(unigram_rows, rows)
    )
    assert_same_rows(
        score_texts(make_corpus_df(spark, rows), model, **options), expected
    )


def test_forward_algorithm_sums_over_all_paths():
    hmm = make_random_chain(4, 5)
    symbols = [3, 1, 1, 4, 2, END_SYMBOL]
    total = sum(
        math.prod(
            hmm.transitions[transition] * hmm.emissions[symbol, transition[1]]
            for transition, symbol in zip(transitions, symbols)
        )
        for transitions in (
            pairwise((END_SYMBOL, *path))
            for path in product(range(4), repeat=len(symbols))
        )
    )
    assert hmm.log10_chances(np.array(symbols)).sum() == pytest.approx(
        math.log10(total)
    )


def test_segmentation_preserves_likelihood_and_expected_counts():
    hmm = make_random_chain(4, 30)
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 30), k=length), END_SYMBOL]
        for length in (0, 254, 0, 1, 3000, 255, 700)
    ]
    counts = HiddenMarkovModel(np.zeros((4, 4)), np.zeros((30, 4)))
    log_likelihood = hmm.add_expected_counts(np.concatenate(sequences), counts)
    expected_totals = map(
        sum,
        zip(
            *(
                brute.forward_backward(hmm.transitions, hmm.emissions, sequence)
                for sequence in sequences
            )
        ),
    )
    for actual, expected in zip(
        (log_likelihood, counts.transitions, counts.emissions), expected_totals
    ):
        assert actual == pytest.approx(expected)


def test_multi_partition_training_pass_equals_one_baum_welch_iteration(spark):
    rows = [(doc_id, generate_text(doc_id * 9, doc_id, 40)) for doc_id in range(40)]
    initial_hmm = train_language_model(
        make_corpus_df(spark, rows),
        TrainingConfig(n_states=3, n_classes=500, n_passes=0),
    ).chain
    model = train_language_model(make_corpus_df(spark, rows), SMALL_TRAINING_CONFIG)
    doc_stats = [
        brute.forward_backward(
            initial_hmm.transitions, initial_hmm.emissions, encode_symbols(text)
        )
        for _, text in rows
    ]
    log_likelihood, *counts = map(sum, zip(*doc_stats))
    expected_hmm = HiddenMarkovModel(*counts).normalized(
        SMALL_TRAINING_CONFIG.smoothing
    )
    assert model.likelihoods == pytest.approx([log_likelihood])
    assert model.chain.transitions == pytest.approx(expected_hmm.transitions)
    assert model.chain.emissions == pytest.approx(expected_hmm.emissions)
    expected_class_sizes = np.ones(len(model.class_sizes))
    for symbol, count in collect_sorted_tuples(model.words, "symbol", "count"):
        expected_class_sizes[symbol] += count + 1
    assert (expected_class_sizes == model.class_sizes).all()


def test_bilingual_model_beats_unigram_baseline_on_held_out_monolingual_but_not_mixed_texts(
    spark,
):
    def make_text(doc_id, language_at):
        return " ".join(
            word + "ab"[language_at(position)]
            for position, word in enumerate(generate_text(80, doc_id, 30).split())
        )

    rows = [(doc_id, make_text(doc_id, lambda _: doc_id % 2)) for doc_id in range(104)]
    model = train_language_model(
        make_corpus_df(spark, rows[4:]), TrainingConfig(n_states=3, smoothing=1e-4)
    )
    assert list(model.likelihoods) == sorted(model.likelihoods)
    scored_df = score_texts(
        make_corpus_df(
            spark, [*rows[:4], (4, make_text(0, lambda position: position % 2))]
        ),
        model,
    )
    *monolingual_gains, mixed_gain = (
        (score - base_score) / 81
        for _, score, base_score in collect_sorted_tuples(
            scored_df, "doc_id", "score", "base_score"
        )
    )
    assert min(monolingual_gains) > 0.8 * math.log10(2) and mixed_gain < 0


def test_rare_word_join_produces_same_scores(spark, as_if_large):
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id, 900).upper()} {'long' * 9}")
        for doc_id in range(70)
    ]
    assert_scores_match_brute_force(
        spark, rows[:50], [*rows, (70, "unseen " * 900)], common_words=5
    )


@pytest.mark.parametrize("n_training", [20, 0])
def test_saved_model_produces_same_scores_after_scratch_table_cleanup(
    spark, tmp_path, n_training
):
    rows = [(doc_id, generate_text(doc_id, doc_id, 60)) for doc_id in range(30)]
    with scratch_scope():
        model = train_language_model(
            make_corpus_df(spark, rows[:n_training]), SMALL_TRAINING_CONFIG
        )
        expected = [
            row.asDict()
            for row in score_texts(make_corpus_df(spark, rows), model).collect()
        ]
        model.write(str(tmp_path / "model"))
    loaded_model = LanguageModel.read(spark, str(tmp_path / "model"))
    assert_same_rows(score_texts(make_corpus_df(spark, rows), loaded_model), expected)
    assert loaded_model.likelihoods == model.likelihoods


@pytest.mark.parametrize("n_training, n_scored", [(11, 13), (0, 10), (2, 0)])
def test_handles_edge_case_rows_and_empty_tables(spark, n_training, n_scored):
    rows = make_edge_case_rows(generate_text(20, 0), 140_000)
    assert_scores_match_brute_force(spark, rows[:n_training], rows[:n_scored])
