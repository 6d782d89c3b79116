"""Tests for license scanning, checked against brute-force comparison of every block with every template."""

import random

import pytest

from applytics.llm.license_texts import LICENSE_PHRASES, TEMPLATES
from applytics.llm.licenses import match_templates, scan_licenses
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

NOTICES = "MIT-License; mit\nlicense, Apache_LICENSE. All rights reserved"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_report_each_matching_block_exactly_once(spark, threshold):
    rng = random.Random(2)
    templates = {
        generate_text(n_words, n_words, n_different=4): f"label {n_words}"
        for n_words in (2, 4, 5, 7, 8, 10, 30)
    }
    weights = [1 / rank for rank in range(1, 7)]
    rows = [
        (
            n,
            " ".join(
                rng.choices([f"w{k}" for k in range(6)], weights, k=rng.randrange(90))
            ),
        )
        for n in range(60)
    ]
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute.find_contained_templates(text, templates, threshold)
    ]
    matches_df = match_templates(make_corpus_df(spark, rows), templates, threshold)
    assert (
        expected
        and collect_sorted_tuples(
            matches_df, "row_key.doc_id", "start", "template", "containment"
        )
        == expected
    )


def test_matches_wrapped_and_reworded_notice_but_not_superficially_similar_text(spark):
    notice = """ * Redistribution and use in source or binary form, with or without
                 * modification, are permitted provided that the following conditions
                 * are met: 1. Redistributions of source code must retain the above copyright notice,
                 * this list of conditions and the following disclaimer. 2. Redistributions in binary form
                 * must reproduce the same in the documentation and/or other materials provided with it."""
    rows = [
        (1, f"{generate_text(45, 1)}\n{notice}\n{generate_text(45, 2)}"),
        (2, "Licensed under the terms we agreed, version 2.0"),
    ]
    matches_by_doc = dict(
        collect_sorted_tuples(
            scan_licenses(make_corpus_df(spark, rows)), "doc_id", "matches"
        )
    )
    assert [
        (match.label, 0.8 < match.containment < 1) for match in matches_by_doc[1]
    ] == [("bsd", True)] and matches_by_doc[2] == []


def test_labels_spdx_tags_ignores_scattered_words_and_is_unaffected_by_long_template(
    spark,
):
    spdx_labels = {
        "MIT": "mit",
        "GPL-3.0-only": "gpl",
        "LGPL-3.0-or-later": "lgpl",
        "BSD-3-Clause": "bsd",
        "CC-BY-4.0": "cc",
    }
    labels_by_text = {
        f"// SPDX-License-Identifier: {tag}": {label}
        for tag, label in (spdx_labels | {"CC-BY-SA-4.0": "cc"}).items()
    }
    labels_by_text[
        "All students have rights, and the front seats are reserved for guests"
    ] = set()
    labels_by_text[f"All rights {generate_text(300, 0)} rights reserved"] = set()
    docs_df = make_corpus_df(spark, list(enumerate(labels_by_text)))
    actual = collect_sorted_tuples(scan_licenses(docs_df), "doc_id", "matches")
    assert [{match.label for match in matches} for _, matches in actual] == list(
        labels_by_text.values()
    )
    assert (
        collect_sorted_tuples(
            scan_licenses(docs_df, TEMPLATES | {generate_text(1000, "terms"): "long"}),
            "doc_id",
            "matches",
        )
        == actual
    )


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(NOTICES), (8, "MİT license émit license")], []]
)
def test_handles_edge_case_rows_and_empty_table(spark, rows):
    def compute_expected(text):
        labels = {
            list(TEMPLATES.values())[template_idx]
            for _, template_idx, _ in brute.find_contained_templates(
                text, TEMPLATES, 0.8
            )
        }
        return (
            len(brute.tokenize_license_text(text)),
            brute.find_license_phrases(text, LICENSE_PHRASES),
            sorted(labels),
        )

    scanned_rows = scan_licenses(make_corpus_df(spark, rows)).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.places,
            sorted(match.label for match in row.matches),
        )
        for row in scanned_rows
    )
    assert sort_tuples(actual) == sort_tuples(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )
