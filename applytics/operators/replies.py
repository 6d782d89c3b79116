"""Run batch inference with a name standardization model and parse its replies."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)

from applytics.functions import json_values
from applytics.functions.text import trim
from applytics.operators.naming import NameRules
from applytics.operators.rows import with_pushdown_barrier
from applytics.schemas import MISSING_TEXT
from applytics.session import task_count

log = logging.getLogger(__name__)

# Maps a batch of texts to one raw reply per text. Runs on the executors.
NamingFunction = Callable[[Sequence[str]], Sequence[str | None]]

REPLY_KEYS = {
    "program": "standardized_program",
    "university": "standardized_university",
}


class ModelUnavailableError(RuntimeError):
    """Raised by a naming function that cannot serve any request. Fails the job instead of triggering the fallback."""


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest ``reply`` for each ``program_text``."""
    return replies.groupBy("program_text").agg(
        max_by("reply", "reply_id").alias("reply")
    )


def with_parsed_answer(replies: DataFrame) -> DataFrame:
    """Add ``answer``: the ``program`` and ``university`` parsed from ``reply``, or null if the reply is invalid.

    Only the substring from the first ``{`` to the next ``}`` is parsed, so any surrounding text is ignored.
    """
    extracted_df = with_pushdown_barrier(
        replies, _object=regexp_extract("reply", r"\A[^{]*+(\{[^}]*+\})", 1)
    )
    parsed_df = with_pushdown_barrier(
        extracted_df, _members=json_values.object_members(col("_object"))
    )
    names_df = with_pushdown_barrier(
        parsed_df,
        **{f"_{kind}": _extract_reply_name(key) for kind, key in REPLY_KEYS.items()},
    )
    is_valid = expr(
        "_members IS NOT NULL AND _program IS NOT NULL AND _university IS NOT NULL"
    )
    answer = when(
        is_valid, expr("struct(_program AS program, _university AS university)")
    )
    return names_df.select(*replies.columns, answer.alias("answer"))


def with_resolved_names(replies: DataFrame, rules: NameRules) -> DataFrame:
    """Add ``program`` and ``university`` from ``reply``, falling back to a rule-based split of ``program_text``.

    ``source`` records which was used: ``model`` or ``rules``.
    """
    source = when(col("answer").isNotNull(), "model").otherwise("rules")
    split_df = rules.with_split(
        with_parsed_answer(replies), when(col("answer").isNull(), col("program_text"))
    )
    name_columns = (coalesce(f"answer.{kind}", kind).alias(kind) for kind in REPLY_KEYS)
    return split_df.select(*replies.columns, source.alias("source"), *name_columns)


def with_rule_based_replies(texts: DataFrame, rules: NameRules) -> DataFrame:
    """Add a ``reply`` in the model's JSON format by applying the splitting rules to each ``program_text``."""
    reply = to_json(struct(*(col(kind).alias(key) for kind, key in REPLY_KEYS.items())))
    return rules.with_split(texts).select(*texts.columns, reply.alias("reply"))


def ask(
    texts: DataFrame, naming_function: NamingFunction, batch_size: int = 64
) -> DataFrame:
    """Call ``naming_function`` on ``program_text`` in batches and add its ``reply``, which is null on failure.

    Write or materialize the result before reusing it, or the function will be called again.
    """

    def append_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                request_batch = batch.slice(start, batch_size)
                replies = _request_replies(
                    naming_function, request_batch["program_text"].to_pylist()
                )
                yield request_batch.append_column(
                    "reply", pa.array(replies, request_batch["program_text"].type)
                )

    repartitioned_df = texts.repartition(
        task_count(texts.sparkSession), xxhash64("program_text")
    )
    return repartitioned_df.mapInArrow(
        append_replies, texts.withColumn("reply", lit(None).cast("string")).schema
    )


def _request_replies(
    naming_function: NamingFunction, texts: list[str]
) -> list[str | None]:
    """Request one reply per text. A failed batch is retried one text at a time to isolate the failure."""
    try:
        text_reply_pairs = zip(texts, naming_function(texts), strict=True)
        return [
            reply if isinstance(reply, str) else None for _, reply in text_reply_pairs
        ]
    except ModelUnavailableError:
        raise
    except Exception:
        if len(texts) > 1:
            return [
                reply
                for text in texts
                for reply in _request_replies(naming_function, [text])
            ]
        log.warning("the naming function failed on %r", texts[0], exc_info=True)
        return [None]


def _extract_reply_name(key: str) -> Column:
    non_string_value = json_values.other_member("_members", key)
    string_value = trim(json_values.string_member("_members", key, ""))
    return when(non_string_value.isNull(), string_value).when(
        non_string_value == "null", MISSING_TEXT
    )
