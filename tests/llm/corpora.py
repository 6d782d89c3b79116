"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.support import sort_key

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key words tokens blocks spans terms term entities bundle text_hash pivots seed score
    ids start size shard slot weight toxic n_words item_id _salt _range query word count tree node position width proof
    key group""".split()


def generate_text(n_words, seed, n_different=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_different)}" for _ in range(n_words))


def make_edge_case_rows(text, long_text_words=30_000):
    """Build edge cases from ``text``: null/negative/duplicate IDs, duplicate rows, null/blank/non-ASCII/long texts."""
    return [
        (1, text),
        (1, text),
        (1, generate_text(70, "same id")),
        (-(2**40), f"{generate_text(9, 'head')}\n{text}"),
        (None, text),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \t\n\v\f\r"),
        (5, "é 雾 \U0001f600 a\x00b İK ▁"),
        (6, f"{generate_text(long_text_words, 'long')} {text}"),
        (7, "x" * 5000),
        (2**62, text),
    ]


def make_corpus_df(spark, rows, id_column="doc_id", partitions=3):
    """Create a DataFrame from (id, text) rows, adding null columns that collide with the operators' internal ones."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return _with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def documents(spark, rows):
    """Like :func:`make_corpus_df`, but for (doc_id, source, lang, n_chars, text) rows."""
    column_types = dict(
        doc_id=pa.int64(),
        source=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
        text=pa.string(),
    )
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return _with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def sort_tuples(rows):
    """Sort tuples in the same order as ``collect_sorted_tuples``."""
    return sorted(rows, key=sort_key)


def get_vocabulary_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )
