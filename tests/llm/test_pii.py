"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit, size

from applytics.llm.pii import (
    HIGH_RECALL_ENTITY_TYPES,
    RedactionPolicy,
    redact,
    find_revealing_terms,
    sanitize,
)
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

ADDRESS = "q.v@mail.example"
CARD = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def gossip(spark):
    """Corpus where a name, town and house number always co-occur with the email address; "writes" is common throughout."""
    rows = [
        (
            n,
            f"{generate_text(5, n)} Quenby of 77 Harrowfen writes from {ADDRESS} {generate_text(5, -n)}",
        )
        for n in range(1, 21)
    ]
    rows += [
        (n, f"{generate_text(30, n)} writes from north of Eastmarch")
        for n in range(21, 200)
    ]
    rows += [(n, "Copied word for word: other@mail.example") for n in range(200, 210)]
    return make_corpus_df(spark, [*rows, (0, "\U0001f600 Ask QUENBY, not Quenbys.")])


def redact_words(words, text):
    return re.sub(
        r"\w+", lambda match: "[REMOVED]" if match[0] in words else match[0], text
    )


def find_disclosure_words(texts):
    spans = brute.find_disclosure_spans(texts, min_contexts=3)
    return {
        text: {text[start:end] for _, start, end in text_spans}
        for text, text_spans in zip(texts, spans)
    }


def test_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        *"@@..--  +()_é\U0001f600\n",
        *"a b.c 1 25 256 007 1.2.3".split(),
        "+49 30 ",
        "5550123",
        CARD,
        ADDRESS,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "1" * 3000,
        "a@b" + ".c" * 20_000,
        "1-" * 30_000,
    ]
    texts += [" ".join(f"u{n}@h.example" for n in range(700))]
    term_spans = brute.find_disclosure_spans(texts, min_contexts=1000)
    for doc_id, text, spans in sanitize(
        make_corpus_df(spark, list(enumerate(texts))),
        RedactionPolicy(min_contexts=1000),
    ).collect():
        assert [span[:3] for span in spans] == brute.find_pii(
            texts[doc_id]
        ) + term_spans[doc_id]
        assert ADDRESS not in text and (spans or text == texts[doc_id])


def test_disclosure_is_pmi_normalized_by_entity_self_information(gossip):
    name_disclosure = math.log(210 * 20 / (20 * 21)) / math.log(210 / 20)
    expected = [
        ("77", 1.0, "[NUMBER]"),
        ("harrowfen", 1.0, "[REMOVED]"),
        ("quenby", pytest.approx(name_disclosure), "[REMOVED]"),
    ]
    assert collect_sorted_tuples(find_revealing_terms(gossip)) == expected


def test_revealing_terms_are_minimally_generalized_even_in_docs_without_the_entity(
    gossip, as_if_large
):
    policy = RedactionPolicy(
        broader={
            "harrowfen": "fenshire",
            "fenshire": "eastmarch",
            "eastmarch": "the realm",
        }
    )
    rows_by_id = {row.doc_id: row for row in sanitize(gossip, policy).collect()}
    texts = dict(collect_sorted_tuples(gossip, "doc_id", "text"))
    rare_words = find_disclosure_words(list(texts.values()))[texts[1]]
    prefix = redact_words(rare_words, generate_text(5, 1))
    suffix = redact_words(rare_words, generate_text(5, -1))
    assert (
        rows_by_id[1].text
        == f"{prefix} [REMOVED] of [NUMBER] eastmarch writes from [EMAIL] {suffix}"
    )
    assert rows_by_id[0][1:] == (
        "\U0001f600 Ask [REMOVED], not Quenbys.",
        [("term", 6, 12, "[REMOVED]")],
    )
    assert rows_by_id[200].text == "[REMOVED] [REMOVED] [REMOVED] [REMOVED]: [EMAIL]"
    assert not any(rows_by_id[n].spans for n in range(21, 200))


@pytest.mark.parametrize("large", [False, True])
def test_name_with_few_contexts_is_redacted_only_in_docs_containing_its_entity(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    padding = "ask " * 11
    cases = [
        ("ask Zorvath at z@mail.example", "ask [REMOVED] at [EMAIL]"),
        ("ask Ulmira at u@mail.example", "ask [REMOVED] at [EMAIL]"),
        (
            f"u@mail.example at 12 Ulmira {padding} ULMIRA",
            f"[EMAIL] at [NUMBER] [REMOVED] {padding} [REMOVED]",
        ),
        *[(f"ask Quenby at {ADDRESS}", "ask [REMOVED] at [EMAIL]")] * 50,
        (f"Quenby {padding} {ADDRESS}", f"[REMOVED] {padding} [EMAIL]"),
        (f"Quenby {padding} other@mail.example", f"Quenby {padding} [EMAIL]"),
        ("ask Quenby", "ask Quenby"),
        *[("ask at", "ask at")] * 400,
    ]
    texts, expected = zip(*cases)
    assert collect_sorted_tuples(
        sanitize(make_corpus_df(spark, list(enumerate(texts)))), "doc_id", "text"
    ) == list(enumerate(expected))


def test_name_unique_to_one_address_is_redacted_at_any_distance_and_at_exact_threshold(
    spark,
):
    def make_texts(name, address, common_entity):
        named_texts = [
            f"{name} {'and ' * (11 + n)}{address} {common_entity}" for n in range(20)
        ]
        return [
            f"{named_texts[0]} {'and ' * 10} once",
            *named_texts[1:],
            *[f"and always {common_entity}"] * 5,
        ]

    docs = make_corpus_df(
        spark, list(enumerate(make_texts("Quenby", ADDRESS, "10.0.0.1")))
    )
    sanitized_df = sanitize(docs, RedactionPolicy(max_disclosure=1.0))
    assert collect_sorted_tuples(sanitized_df, "doc_id", "text") == list(
        enumerate(make_texts("[REMOVED]", "[EMAIL]", "[IP]"))
    )


def test_redacts_every_name_in_contact_directory(spark):
    directory = "".join(f"ask name{n} at u{n}@h.example\n" for n in range(3000))
    docs = make_corpus_df(
        spark, [(0, directory), (1, "ask at"), (2, f"{directory} at")]
    )
    [(text,)] = collect_sorted_tuples(sanitize(docs).filter("doc_id = 0"), "text")
    assert text.splitlines() == ["ask [REMOVED] at [EMAIL]"] * 3000


def test_redact_handles_edge_case_rows_and_overlapping_spans(spark):
    pii_text = f"é 10.0.0.1@b.example, +1 10.20.30.40 9 and {CARD}."
    masked_text = "é [EMAIL], [PHONE] [REMOVED] [CARD]."
    rows = make_edge_case_rows(pii_text)
    docs = make_corpus_df(spark, rows).withColumn("n_chars", lit(-1))
    result = redact(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    rare_words_by_text = find_disclosure_words([text or "" for _, text in rows])
    expected = [
        (
            doc_id,
            text
            and redact_words(
                rare_words_by_text[text], text.replace(pii_text, masked_text)
            ),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(result, "doc_id", "text", "n_chars") == sort_tuples(
        (doc_id, text, len(text) if masked_text in (text or "") else -1)
        for doc_id, text in expected
    )


def test_sanitize_handles_long_text_with_many_entities_and_revealing_terms(spark):
    line_template = "\ufeff\U0001f600 ask {} at {}\ufeff\n"
    rows = [
        (0, line_template.format("Mail", ADDRESS) * 30_000),
        *((n, f"w{n} mail {ADDRESS}") for n in range(1, 6)),
    ]
    rows += [(n, "ask at") for n in range(6, 50)]
    [(text, n_spans)] = (
        sanitize(make_corpus_df(spark, rows))
        .filter("doc_id = 0")
        .select("text", size("spans"))
        .collect()
    )
    assert n_spans == 60_000
    assert (
        text.splitlines(keepends=True)
        == [line_template.format("[REMOVED]", "[EMAIL]")] * 30_000
    )


def test_high_recall_policy_masks_mistyped_card_number(spark):
    sanitized_df = sanitize(
        make_corpus_df(spark, [(1, "4111-1111-1111-1112, 41111")]),
        RedactionPolicy(kinds=HIGH_RECALL_ENTITY_TYPES),
    )
    assert collect_sorted_tuples(sanitized_df, "text") == [("[CARD], 41111",)]


def test_empty_input_returns_empty_result(spark):
    assert sanitize(make_corpus_df(spark, [])).isEmpty()
