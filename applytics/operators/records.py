"""Validate untyped records and convert them to the applicants table schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from applytics.functions import values
from applytics.operators.rows import with_pushdown_barrier
from applytics.schemas import (
    APPLICANTS_SCHEMA,
    RECORD_SCHEMA,
    SCORE_COLUMNS,
    MISSING_TEXT,
)

_COLUMN_TO_FIELD = {"p_id": "id", "us_or_international": "us_international"}
_TYPED_COLUMN_TO_FIELD = {
    "date_added": "date_added",
    **{column: field for field, column in SCORE_COLUMNS.items()},
}


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined. Nothing has been written."""


def typed(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert valid records to the table's 16 columns, followed by ``passthrough_columns``. Drop invalid records."""
    parsed_df = with_pushdown_barrier(
        records,
        _parsed=struct(
            *(value.alias(field) for field, value in _field_parsers().items())
        ),
    )
    is_valid = " AND ".join(
        f"_parsed.{field} IS NOT NULL"
        for field in ["id", *_TYPED_COLUMN_TO_FIELD.values()]
    )
    source_fields = {
        **_COLUMN_TO_FIELD,
        **{
            column: f"_parsed.{field}"
            for column, field in _TYPED_COLUMN_TO_FIELD.items()
        },
    }
    select_exprs = (
        f"{source_fields.get(column, column)} AS {column}"
        for column in APPLICANTS_SCHEMA.names
    )
    return parsed_df.filter(is_valid).selectExpr(*select_exprs, *passthrough_columns)


def records_to_posts(parsed_records: DataFrame) -> DataFrame:
    """Select the table's 16 columns from records whose date and scores are already typed and named as in the table."""
    return parsed_records.selectExpr(
        *(
            f"{_COLUMN_TO_FIELD.get(column, column)} AS {column}"
            for column in APPLICANTS_SCHEMA.names
        )
    )


def posts_to_records(posts: DataFrame) -> DataFrame:
    """Convert posts back to records (the inverse of :func:`typed`).

    The three fields that the table does not store are set to ``MISSING_TEXT``.
    """
    fields = {
        _COLUMN_TO_FIELD.get(column, column): col(column)
        for column in APPLICANTS_SCHEMA.names
    }
    fields |= {
        field: values.format_score(col(column))
        for field, column in SCORE_COLUMNS.items()
    }
    fields["date_added"] = values.format_short_date(col("date_added"))
    return posts.select(
        *(
            fields.get(field, lit(MISSING_TEXT)).alias(field)
            for field in RECORD_SCHEMA.names
        )
    )


def content_digest() -> Column:
    """Return a null-aware 64-bit hash of a post's 16 columns."""
    return expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in APPLICANTS_SCHEMA.names)})"
    )


def is_bad() -> Column:
    """Return whether a record's id, date or any of its scores is missing or cannot be parsed."""
    return greatest(*(value.isNull() for value in _field_parsers().values()))


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records with all their columns, plus a ``problems`` array.

    The array holds the ``field``, ``reason`` and ``raw_value`` of each invalid field.
    """
    problems = (
        when(
            value.isNull(),
            expr(
                f"struct('{field}' AS field, if({field} IS NULL, 'missing', 'malformed') AS reason,"
                f" string({field}) AS raw_value)"
            ),
        )
        for field, value in _field_parsers().items()
    )
    return records.filter(is_bad()).withColumn(
        "problems", array_compact(array(*problems))
    )


def require_no_rejects(rejects: DataFrame, message: str) -> None:
    """Enforce strict mode: raise :class:`RejectedInputError` with an example row if ``rejects`` is not empty."""
    example = rejects.first()
    if example is not None:
        raise RejectedInputError(
            f"{message}, for example {example.asDict(recursive=True)}"
        )


@cache
def _field_parsers() -> dict[str, Column]:
    """Map each validated field to an expression for its typed value, which is null if the field is invalid."""
    scores = {field: values.score(col(field)) for field in SCORE_COLUMNS}
    return {
        "id": col("id"),
        "date_added": values.short_date(col("date_added")),
        **scores,
    }
