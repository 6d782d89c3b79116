"""Tests for benchmark leak detection, checked against brute-force alignment of every passage with every text."""

import random

import pytest

from applytics.llm import decontamination
from applytics.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm import brute
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

# Synthetic benchmark question.
QUESTION = "Which of the four lamplighters of Orrowmere is at the bridge first if each walks half as fast as the last?"


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "š", "š" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
def test_finds_all_matches_within_edit_budget_with_exact_distance(
    spark, monkeypatch, error_rate
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(1)

    def generate_letters(count):
        return "".join(rng.choices("abcé雾", k=count))

    items = list(
        enumerate(
            generate_letters(length) for length in (20, 21, 30, 39, 40, 64, 99, 100)
        )
    )
    texts = [
        generate_letters(rng.randrange(3) * 17)
        + apply_random_edits(
            rng, item, rng.randrange(2 + int(1.6 * error_rate * len(item)))
        )
        for _, item in items * 12
    ]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        if (match := brute.find_closest_substring(item, text))[0]
        <= error_rate * len(item) + 1e-9
    ]
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    benchmark_df = make_corpus_df(spark, items, "item_id")
    leaks_df = find_leaks(
        docs_df, benchmark_df, error_rate=error_rate, chars_per_pass=250
    )
    assert (
        collect_sorted_tuples(leaks_df, "row_key.doc_id", "item_id", "edits", "end")
        == expected
    )
    assert 20 < len(expected) < len(texts)


def test_partial_match_ignores_case_and_whitespace_but_does_not_span_documents(spark):
    item = generate_text(200, "item")
    excerpt = item[333:490].upper().replace(" ", "\n  ")
    rows = [
        (1, f"so {excerpt}"),
        (2, item[:60]),
        (3, item[60:120]),
        (4, generate_text(200, "other")),
    ]
    report_df = build_contamination_report(
        make_corpus_df(spark, rows, partitions=1),
        make_corpus_df(spark, [(9, item)], "item_id"),
    )
    assert collect_sorted_tuples(report_df, "doc_id", "closest_item", "edits") == [
        (1, 9, 0),
        *((n, None, None) for n in (2, 3, 4)),
    ]


def test_detects_any_100_character_substring_of_an_item(spark):
    item = "".join(random.Random(3).choices("abcdefgh", k=250))
    docs_df = make_corpus_df(
        spark,
        [(start, f"see {item[start : start + 100]} there") for start in range(151)],
    )
    assert drop_contaminated(
        docs_df, make_corpus_df(spark, [(9, item)], "item_id")
    ).isEmpty()


def test_full_edit_budget_applies_at_every_offset(spark):
    item = "".join(random.Random(3).choices("abcdefgh", k=250))

    # Inject synthetic typos into a 100-character passage.
    def inject_typos(start, n_typos):
        return "".join(
            "š" if i in range(4, 9 * n_typos, 9) else item[start + i]
            for i in range(100)
        )

    leaked_texts = [
        *(inject_typos(start, 10) for start in range(151)),
        *(item[start : start + 90] for start in range(161)),
    ]
    clean_texts = [
        *(inject_typos(start, 11) for start in range(151)),
        *(item[start : start + 89] for start in range(162)),
    ]
    clean_df = drop_contaminated(
        make_corpus_df(spark, list(enumerate(clean_texts + leaked_texts))),
        make_corpus_df(spark, [(9, item)], "item_id"),
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == list(
        enumerate(clean_texts)
    )


@pytest.mark.parametrize("stride", [1, 20, 100])
def test_reports_closest_passage_per_section(spark, monkeypatch, stride):
    monkeypatch.setattr(decontamination, "_SECTIONS_PER_PIECE", 4)
    rng = random.Random(5)
    item = "".join(rng.choices("abcé雾", k=215))
    texts = [
        apply_random_edits(
            rng, item[offset : offset + rng.randrange(90, 125)], rng.randrange(16)
        )
        for offset in range(0, 120, 5)
    ]
    best_matches = {}
    for doc_id, text in enumerate(texts):
        for start in range(116):
            match = (
                *brute.find_closest_substring(item[start : start + 100], text),
                start,
            )
            section = start // stride
            if match[0] <= 10:
                best_matches[doc_id, section] = min(
                    match, best_matches.get((doc_id, section), match)
                )
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    benchmark_df = make_corpus_df(spark, [(9, item)], "item_id")
    leaks_df = find_leaks(docs_df, benchmark_df, stride_chars=stride)
    expected = sort_tuples(
        (doc_id, *match) for (doc_id, _), match in best_matches.items()
    )
    assert (
        collect_sorted_tuples(
            leaks_df, "row_key.doc_id", "edits", "end", "passage_start"
        )
        == expected
    )
    assert 5 < len({row[0] for row in expected}) < len(texts)


def test_short_items_match_on_word_boundaries_or_in_unsegmented_scripts(spark):
    # Synthetic benchmark questions.
    items = [(1, "Who lit the lamps?"), (2, "谁点了灯"), (3, "ox")]
    expected_by_text = {
        "so: who lit the lamps?no idea": (1, 0, 18),
        "Twho lit the lamps?": (1, 1, 18),
        "ATwho lit the lamps?": (None, None, None),
        "昨天谁点了灯呢": (2, 0, 4),
        "box oxen (ox)": (3, 0, 2),
        "OX": (3, 0, 2),
        "box oxen ox2": (None, None, None),
    }
    report_df = build_contamination_report(
        make_corpus_df(spark, list(enumerate(expected_by_text))),
        make_corpus_df(spark, items, "item_id"),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            report_df, "doc_id", "closest_item", "edits", "matched_chars"
        )
    ] == [*expected_by_text.values()]


def test_20_mb_benchmark_uses_single_scan(spark, capsys):
    text_expr = "concat_ws(' ', transform(sequence(1, 8), n -> sha2(concat(id, ':', n), 256))) AS text"
    benchmark_df = spark.range(40_000).selectExpr("id AS item_id", text_expr)
    leaks_df = find_leaks(
        spark.range(39_999, 40_003).selectExpr("id AS doc_id", text_expr), benchmark_df
    )
    leaks_df.explain()
    assert "Union" not in capsys.readouterr().out
    assert set(collect_sorted_tuples(leaks_df, "row_key.doc_id", "item_id")) == {
        (39_999, 39_999)
    }


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    rows = make_edge_case_rows(QUESTION, 250_000)
    items = [
        (5, QUESTION),
        (5, QUESTION),
        (6, QUESTION),
        (1, None),
        (2, ""),
        (3, "w"),
        (None, "y" * 30),
    ]
    docs_df = make_corpus_df(spark, rows)
    benchmark_df = make_corpus_df(spark, items, "item_id")
    expected_by_contamination = {
        True: (True, 2, 5, 0, 100),
        False: (False, 0, None, None, None),
    }
    expected = sort_tuples(
        (doc_id, *expected_by_contamination[QUESTION in (text or "")])
        for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(build_contamination_report(docs_df, benchmark_df))
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_tuples(
        row for row in rows if QUESTION not in (row[1] or "")
    )


def test_handles_empty_tables(spark):
    assert find_leaks(
        make_corpus_df(spark, []), make_corpus_df(spark, [(1, QUESTION)], "item_id")
    ).isEmpty()
    assert (
        drop_contaminated(
            make_corpus_df(spark, [(1, QUESTION)]), make_corpus_df(spark, [], "item_id")
        ).count()
        == 1
    )
