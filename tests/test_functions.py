"""Tests for column expressions, checked against known examples and Python's string functions."""

import datetime
import html
import random
from difflib import SequenceMatcher

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from applytics.functions import markup, measures, text, values
from applytics.functions.similarity import ratio
from tests.brute.basics import percent


def evaluate_column_function(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(inputs), pa.string())}))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def check(spark, column_fn, examples):
    assert (
        dict(zip(examples, evaluate_column_function(spark, column_fn, examples)))
        == examples
    )


def generate_random_texts(alphabet, count=2000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_ascii_and_unicode_title_case_differ_on_apostrophes_and_accents(spark):
    inputs = ["don't stop", "XIT media-lab", "o'neill's school", "école", "", None]
    assert evaluate_column_function(spark, text.title_ascii, inputs) == [
        "Don't Stop",
        "Xit Media-Lab",
        "O'neill'S School",
        "éCole",
        "",
        None,
    ]
    assert evaluate_column_function(spark, text.title_unicode, inputs) == [
        "Don'T Stop",
        "Xit Media-Lab",
        "O'Neill'S School",
        "École",
        "",
        None,
    ]


def test_unicode_title_case_matches_python(spark):
    texts = generate_random_texts("aAzZéÉßǆﬁİıиИ雾ª1_'’- \t")
    assert evaluate_column_function(spark, text.title_unicode, texts) == [
        item.title() for item in texts
    ]


def test_trim_and_squeeze_handle_unicode_whitespace(spark):
    texts = generate_random_texts(f"abcdef\N{ZERO WIDTH SPACE}{text.WHITE_SPACE}")
    assert evaluate_column_function(spark, text.trim, texts) == [
        item.strip() for item in texts
    ]
    assert evaluate_column_function(spark, text.squeeze, texts) == [
        " ".join(item.split()) for item in texts
    ]


def test_lower_of_matches_whole_word_only(spark):
    check(
        spark,
        text.lower_of,
        {
            "Of A Of": "of A of",
            "Office Of-X": "Office of-X",
            "雾Of Of_ Of2": "雾Of Of_ Of2",
        },
    )


def test_html_character_references_are_decoded_once(spark):
    fragments = [
        "&amp;",
        "lt;",
        "&lt;",
        "&gt;",
        "&quot;",
        "&nbsp;",
        "&#38;",
        "&#x1F393;",
        "&#150;",
        "&#0;",
        "&#65279;",
        "& ",
        "é",
    ]
    texts = generate_random_texts(fragments, 500)
    assert evaluate_column_function(spark, markup.text_of, texts) == [
        html.unescape(item) for item in texts
    ]


def test_nested_elements_are_returned_in_document_order(spark):
    examples = {
        '<i><i>a</i>b<i>c<i></i></i></i><i x="1">d<img/></i>': [
            "<i>a</i>b<i>c<i></i></i>",
            "a",
            "c<i></i>",
            "",
            "d<img/>",
        ],
        "plain": [],
    }
    check(spark, lambda column: markup.extract_nested_inner_html(column, "i"), examples)


def test_long_page_does_not_cause_regex_stack_overflow(spark):
    page = f"<tbody>{'<tr><td><!-- -->x</td></tr>' * 100_000}</tbody>"
    assert evaluate_column_function(
        spark,
        lambda column: length(markup.extract_first_element(column, "tbody")),
        [page, page[:-1]],
    ) == [len(page), 0]


def test_score_parses_only_plain_decimals(spark):
    valid_cases = {"None": -1.0, " 3.25\n": 3.25, "4.": 4.0, "+.5": 0.5, "-2": -2.0}
    check(
        spark,
        values.score,
        valid_cases | dict.fromkeys(["3,8", "nan", "1e3", "3.5f", "", "none", None]),
    )


def test_short_date_requires_valid_date_in_exact_format(spark):
    valid_cases = {
        "jUN 3, 2026": datetime.date(2026, 6, 3),
        "Feb 29, 2024": datetime.date(2024, 2, 29),
    }
    check(
        spark,
        values.short_date,
        valid_cases
        | dict.fromkeys(
            ["Feb 29, 1500", "June 3, 2026", "Jun 3, 26", " Jun 3, 2026", None]
        ),
    )


def test_percent_rounds_half_up(spark):
    pairs = [
        (part, whole)
        for whole in (0, 7, 160, 800, 20_000)
        for part in range(min(whole, 600) + 1)
    ]
    df = spark.createDataFrame(pa.table(dict(zip(("part", "whole"), zip(*pairs)))))
    actual = [row[0] for row in df.select(measures.percent("part", "whole")).collect()]
    assert actual == [percent(*pair) for pair in pairs]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.text("abc é", max_size=25),
    st.text("abc é", max_size=25),
    st.sampled_from([0.0, 0.5, 0.8, 0.86, 1.0]),
)
def test_similarity_ratio_matches_difflib(name, spelling, cutoff):
    expected = SequenceMatcher(None, name, spelling, autojunk=False).ratio()
    assert ratio(name, spelling, cutoff) == (expected if expected >= cutoff else None)
