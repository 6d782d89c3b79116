"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from applytics.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

INSULTS = ["grobnik", "snarfle", "vexwort"]
TRAINING_CONFIG = TrainingConfig(
    identity_terms=[("northfolk", "southfolk", "islanders")]
)


def generate_labelled_texts(n_texts):
    """Yield labelled rows where one identity term occurs only in toxic texts, so it spuriously predicts the label."""
    rng = random.Random(n_texts)
    for doc_id in range(n_texts):
        is_toxic = doc_id % 4 == 0
        toxic_phrase = f"{rng.choice(['northfolk', 'northfolk', 'they'])} are {rng.choice(INSULTS)}"
        yield doc_id, f"{generate_text(12, rng.random(), 80)}. {toxic_phrase if is_toxic else 'they are here'}!", int(
            is_toxic
        )


def train_model(spark, rows, config=TRAINING_CONFIG):
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in rows], "doc_id long, toxic int"
    )
    return train_toxicity(
        make_corpus_df(spark, [row[:2] for row in rows]), labels, config
    )


def scores(spark, model, texts):
    return np.array(
        [
            score
            for _, score in collect_sorted_tuples(
                score_toxicity(make_corpus_df(spark, list(enumerate(texts))), model)
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, list(generate_labelled_texts(400)))


def test_classifies_unseen_texts_and_inflected_insults(spark, model):
    _, texts, labels = zip(
        *generate_labelled_texts(200), (0, "what “GROBNIKS” they are", 1)
    )
    assert list(scores(spark, model, texts) >= 0.7) == list(labels)


def test_counterfactual_penalty_prevents_false_positives_on_identity_terms(spark):
    # The extra toxic rows contain no known insult, so the unpenalized model can only rely on the identity term.
    rows = [
        *generate_labelled_texts(400),
        *(
            (1000 + n, f"{generate_text(12, n, 80)}. northfolk are here!", 1)
            for n in range(12)
        ),
    ]
    neutral_texts = [
        f"{group} meet {group} and other {group} here"
        for group in ("northfolk", "islanders")
    ]
    baseline_scores = scores(
        spark,
        train_model(spark, rows, replace(TRAINING_CONFIG, fairness=0)),
        neutral_texts,
    )
    *debiased_scores, toxic_score = scores(
        spark, train_model(spark, rows), [*neutral_texts, "northfolk are vexwort"]
    )
    assert baseline_scores[0] >= 0.7 > baseline_scores[1]
    assert (
        max(debiased_scores) < 0.1
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
        and toxic_score >= 0.7
    )


def test_fit_matches_newtons_method_on_dense_feature_matrix(spark):
    rows = [
        (n, f"{generate_text(25, n, 900)}. {text}", toxic)
        for n, text, toxic in generate_labelled_texts(60)
    ]
    config = TrainingConfig(
        weight_decay=0.1, tolerance=1e-12, identity_terms=[("northfolk", "southfolk")]
    )
    fitted_model, (_, texts, labels) = train_model(spark, rows, config), map(
        np.array, zip(*rows)
    )

    def extract_features(text):
        words = re.findall("[a-z0-9]+", text)
        counts = Counter(
            [
                *words,
                *(
                    f"{word[:n]}-"
                    for word in words
                    for n in range(4, 9)
                    if len(word) >= n
                ),
            ]
        )
        return {
            name: math.sqrt(100 * count / max(len(words), 25))
            for name, count in counts.items()
        }

    def build_design_matrix(sentences):
        values = [
            [features.get(name, 0) for name in feature_names] + [1]
            for features in map(extract_features, sentences)
        ]
        return np.array(values, np.float16).astype(float)

    feature_names = sorted({name for text in texts for name in extract_features(text)})
    identity_sentences = [
        sentence
        for text in texts
        for sentence in re.findall("[^.!]+", text)
        if "northfolk" in sentence
    ]
    design_matrix = build_design_matrix(texts)
    pair_diffs = build_design_matrix(identity_sentences) - build_design_matrix(
        text.replace("north", "south") for text in identity_sentences
    )
    n_clean, n_toxic = (
        (design_matrix[labels == label, :-1] > 0).sum(axis=0) for label in (0, 1)
    )
    feature_strength = (
        np.log(
            (n_toxic + 2) / (n_clean * (labels.sum() + 1) / (61 - labels.sum()) + 2)
        ).clip(0)
        + 0.1
    )
    penalty = np.diag(
        [*(0.1 / 60 * (feature_strength.max() / feature_strength) ** 4), 0]
    ) + pair_diffs.T @ pair_diffs / len(pair_diffs)
    weights = np.zeros(len(feature_names) + 1)
    for _ in range(15):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix / 60 + 2 * penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) / 60 + 2 * penalty @ weights
        )
    assert (len(fitted_model.slots), fitted_model.n_pairs) == (
        len(feature_names),
        len(identity_sentences),
    ) and len(feature_names) > 1400
    assert scores(spark, fitted_model, texts.tolist()) == pytest.approx(probs, abs=1e-5)


def test_capped_training_sample_ignores_row_order_duplicates_and_nulls(spark):
    rows = list(generate_labelled_texts(200))
    capped_config = replace(TRAINING_CONFIG, max_rows=60)
    baseline_model = train_model(spark, rows, capped_config)
    noisy_model = train_model(
        spark,
        [*reversed(rows), *rows, (None, "x", 1), (900, "y", None), (0, rows[0][1], 0)],
        capped_config,
    )
    assert list(baseline_model.slots) == list(noisy_model.slots)
    assert baseline_model.weights == pytest.approx(noisy_model.weights)


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    toxic_text = "grobnik snarfle vexwort " * 2000
    rows = make_edge_case_rows(toxic_text)
    docs = make_corpus_df(spark, rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_tuples(
        row for row in rows if toxic_text not in (row[1] or "")
    )
    null_score, empty_score = scores(spark, model, [None, ""])
    assert 0 < null_score == empty_score < 0.5
    assert drop_toxic(
        make_corpus_df(spark, [(1, None)]), model, threshold=null_score
    ).isEmpty()


def test_handles_empty_input_and_single_class_labels(spark, model):
    assert score_toxicity(make_corpus_df(spark, []), model).isEmpty()
    assert list(scores(spark, train_model(spark, []), ["grobnik"])) == [0.5]
    assert (
        scores(spark, train_model(spark, [(1, "fine", 0), (2, None, 0)]), ["grobnik"])[
            0
        ]
        < 0.5
    )
