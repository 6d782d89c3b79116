"""Tests for parsing JSON input regardless of size or nesting depth."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from applytics.operators import replies
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *'[]{},: \n"\\',
    '"rows"',
    '"a\\u00e9"',
    '"\t"',
    *"0 -1.5e3 01 1. true null NaN [] {}".split(),
]
TEMPLATES = [
    "{}",
    "[{}]",
    '{{"rows":[{}]}}',
    '[{{"a":{}}}]',
    '{{"rows":[1],{}:[{{}},2]}}',
]
TEMPLATES += [
    '{{"a":{{{}}},"rows":[1]}}',
    '{{"rows":[1],"a":{{"b":1,{}}},"rows":[2],"c":0}}',
    '[1],"a":0,{}',
]
TEMPLATES += ['{{"rows":[1],"rows":{},"a":[2]}}', '{{"a":0,"rows":[1]{},"b":0}}']
# String values that a parser could mistake for JSON syntax.
EDGE_CASE_STRINGS = [
    "},{",
    '"],["',
    "\\",
    '\\"',
    "\\" * 40,
    "é雾\U0001f600",
    "\n",
    '{"rows":[',
    "",
]


def generate_edge_case_value(rng, depth=0):
    children = (
        generate_edge_case_value(rng, depth + 1) for _ in range(rng.randrange(4))
    )
    match rng.randrange(3 if depth > 2 else 6):
        case 0 | 1:
            return "".join(rng.choices(EDGE_CASE_STRINGS, k=2))
        case 2:
            return rng.choice([None, True, -1.5, 10**30])
        case 3:
            return list(children)
    return {rng.choice([*EDGE_CASE_STRINGS, "rows"]): child for child in children}


def test_parses_reply_exceeding_spark_json_limits_without_changing_config(spark):
    # The reply is synthetic.
    reply = (
        json.dumps({"standardized_program": "Art", "k" * 50_001: 1})[:-1]
        + ', "standardized_program": "Law"}'
    )
    conf_before = spark.conf.getAll
    parsed_df = replies.with_parsed_answer(
        spark.range(1).select(lit(reply).alias("reply"))
    )
    assert (
        collect_sorted_tuples(parsed_df, "answer.*") == [("Law", "")]
        and spark.conf.getAll == conf_before
    )
