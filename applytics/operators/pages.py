"""Result pages to rows, entries and records.

A page lists posts in the rows of its first ``tbody``. A post (an *entry*) is a *primary* row of cells
and the rows up to the next one: a *secondary* row of boxes, perhaps a *comment* row, and any ads.
Rows are recognized by their content, not their position. Everything here works on one page at
a time with native expressions, so cleaning needs neither a shuffle nor a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from applytics.functions import markup, values
from applytics.functions.markup import (
    closing_tag_pattern,
    opening_tag_pattern,
    until_tags_pattern,
)
from applytics.functions.text import squeeze, title_ascii, trim
from applytics.operators.rows import with_pushdown_barrier
from applytics.schemas import RECORD_SCHEMA, SCORE_COLUMNS, MISSING_TEXT

BASE_URL = "https://results.example"
ENTRIES_PER_PAGE = 20


def _row_with_tags_pattern(tag: str, count: int) -> str:
    return f"(?:{until_tags_pattern(tag, '/tr')}{opening_tag_pattern(tag)}){{{count}}}"


_PRIMARY = _row_with_tags_pattern("td", 2)
_COMMENT = _row_with_tags_pattern("p", 1)
_SECONDARY = _row_with_tags_pattern("div", 4)
_ENTRY_PART_COLUMNS = (
    "cells",
    "spans",
    "later_rows",
    "secondary",
    "status_text",
    "href",
)


def with_body(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``body``: the first ``tbody``, unchanged; empty if the page has none or is cut off in it."""
    return with_pushdown_barrier(
        pages, body=markup.extract_first_element("html", "tbody")
    ).drop("html")


def entry_count(body: str) -> Column:
    """The number of primary rows in a body."""
    return regexp_count(
        markup.normalized(body), lit(opening_tag_pattern("tr") + _PRIMARY)
    )


def with_rows(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``has_body`` and an array of ``rows`` with their ``entry_no``, ``kind`` and ``content``."""

    def kind(row: Column) -> Column:
        return (
            when(row.rlike(rf"\A{_PRIMARY}"), "primary")
            .when(row.rlike(rf"\A{_COMMENT}"), "comment")
            .when(row.rlike(rf"\A{_SECONDARY}"), "secondary")
            .otherwise("ad")
        )

    def rows_of(piece: Column, entry_no: Column) -> Column:
        return transform(
            markup.extract_inner_html(_restore_row_prefix(piece, entry_no), "tr"),
            lambda row: struct(
                entry_no.alias("entry_no"),
                kind(row).alias("kind"),
                row.alias("content"),
            ),
        )

    rows = flatten(transform(_split_at_entries("body"), rows_of))
    return with_pushdown_barrier(
        with_body(pages), has_body=col("body") != "", rows=rows
    ).drop("body")


def parse_entries(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by one row per entry, and one with ``entry_no`` 0 that stands for the page itself.

    ``defect`` says why a page or an entry cannot be cleaned, and is null if it can. ``id`` is the number
    in the entry's link. ``markup`` holds a defective entry's rows, or the whole of a defective page.
    """
    pieces = when(col("has_body"), _split_at_entries("body")).otherwise(array("html"))
    cut = (
        pages.withColumn("body", markup.extract_first_element("html", "tbody"))
        .withColumn("has_body", col("body") != "")
        .select("*", posexplode(pieces).alias("entry_no", "piece"))
        .withColumn(
            "halves",
            when(col("entry_no") > 0, split("piece", closing_tag_pattern("tr"), 2)),
        )
    )
    parts = with_pushdown_barrier(
        with_pushdown_barrier(cut, **_outer_part_expressions()),
        **_inner_part_expressions(),
    )
    defect = expr("""CASE WHEN entry_no = 0 THEN if(has_body, NULL, 'no_body')
                WHEN size(cells) < 5 THEN 'cells'
                WHEN size(spans) < 2 THEN 'spans'
                WHEN NOT contains(status_text, ' on ') THEN 'status'
                WHEN id IS NULL THEN 'link'
                WHEN secondary = '' THEN 'no_secondary' END""")
    return (
        parts.withColumn("id", values.extract_id_from_href("href"))
        .withColumn("defect", defect)
        .withColumn(
            "markup",
            when(
                col("defect").isNotNull(),
                _restore_row_prefix(col("piece"), col("entry_no")),
            ),
        )
        .drop("html", "body", "has_body", "piece", "halves")
    )


def is_well_formed() -> Column:
    """Whether a row of :func:`entries` is an entry that can be cleaned."""
    return expr("entry_no > 0 AND defect IS NULL")


def get_rejected_entries(page_entries: DataFrame, position: Sequence[str]) -> DataFrame:
    """The pages and entries that cannot be cleaned: their ``position`` columns, reason, id and markup."""
    return page_entries.filter("defect IS NOT NULL").selectExpr(
        *position, "defect AS reason", "id", "markup"
    )


def with_score_boxes(page_entries: DataFrame) -> DataFrame:
    """Add ``boxes``: for each box after term and origin, its ``text`` and the ``score`` it sets, if any."""
    texts = transform(
        markup.extract_nested_inner_html("secondary", "div", skip=4), markup.text_of
    )
    return page_entries.withColumn("boxes", _classify_boxes(texts))


def with_record_fields(page_entries: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Add the 19 record fields to :func:`entries`. They mean something only where the entry is well-formed."""
    texts, boxes, fields = _record_expressions(base_url)
    with_texts = page_entries.withColumn("texts", texts).withColumn("boxes", boxes)
    return with_pushdown_barrier(with_texts, **fields).drop(
        "texts", "boxes", *_ENTRY_PART_COLUMNS
    )


def clean_pages(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One record per well-formed entry, with ``entry_no`` and the page's columns other than ``html``."""
    return with_record_fields(
        parse_entries(pages).filter(is_well_formed()), base_url
    ).drop("defect", "markup")


def _split_at_entries(body: str) -> Column:
    """What precedes the first entry, then each entry less its first three characters: a literal is found fastest."""
    rows = substring_index(markup.normalized(body), "</tbody", 1)
    return split(
        rows, f"<tr(?={opening_tag_pattern('tr').removeprefix('<tr')}{_PRIMARY})"
    )


def _restore_row_prefix(piece: Column, entry_no: Column) -> Column:
    return when(entry_no > 0, concat(lit("<tr"), piece)).otherwise(piece)


# Building the expressions below takes hundreds of calls into the JVM, which a stream would repeat for every batch.
@cache
def _outer_part_expressions() -> dict[str, Column]:
    later_rows = get("halves", 1)
    secondary = f"{opening_tag_pattern('tr')}(?={_SECONDARY})({until_tags_pattern('p', '/tr')})</tr"
    return {
        "cells": markup.extract_inner_html(get("halves", 0), "td"),
        "later_rows": later_rows,
        "secondary": regexp_extract(later_rows, secondary, 1),
    }


@cache
def _inner_part_expressions() -> dict[str, Column]:
    href = array(markup.extract_first_attribute(get("cells", 4), "a", "href"))
    return {
        "spans": markup.extract_nested_inner_html(get("cells", 1), "span"),
        "status_text": markup.text_of(get("cells", 3)),
        "href": transform(href, markup.text_of)[0],
    }


@cache
def _record_expressions(base_url: str) -> tuple[Column, Column, dict[str, Column]]:
    """The ``texts`` of an entry's elements, the score ``boxes`` among them, and the fields made from both."""
    remarks = regexp_extract_all(
        "later_rows",
        lit(f"{opening_tag_pattern('tr')}{_COMMENT}({until_tags_pattern('/p')})"),
        1,
    )
    single = array(
        get("cells", 0),
        get("spans", 0),
        get("spans", 1),
        get("cells", 2),
        get(remarks, 0),
    )
    texts = transform(
        concat(single, markup.extract_nested_inner_html("secondary", "div", skip=2)),
        markup.text_of,
    )
    university, program, degree, date_added, comments, term, origin = (
        get("texts", place) for place in range(7)
    )
    boxes = _classify_boxes(F.slice("texts", 8, size("texts")))
    status, status_date = (
        trim(split_part("status_text", lit(" on "), lit(part))) for part in (1, 2)
    )

    def last_score(name: str) -> Column:
        box = try_element_at(
            F.filter("boxes", lambda box: box["score"] == name), lit(-1)
        )
        return substring_index(box["text"], " ", -1)

    found = {
        "program": title_ascii(trim(program)),
        "university": trim(university),
        "comments": comments,
        "date_added": trim(date_added),
        "url": concat(lit(base_url), "href"),
        "status": status,
        "status_date": status_date,
        "accepted": values.decision_date(status, status_date, "Accepted"),
        "rejected": values.decision_date(status, status_date, "Rejected"),
        "term": term,
        "us_international": origin,
        "degree": trim(degree),
        **{name: last_score(name) for name in SCORE_COLUMNS},
    }
    unset = lit(MISSING_TEXT)
    return (
        texts,
        boxes,
        {
            name: coalesce(found.get(name, unset), unset)
            for name in RECORD_SCHEMA.names
            if name != "id"
        },
    )


def _classify_boxes(texts: Column) -> Column:
    def classified(text: Column) -> Column:
        score = (
            when(text.rlike(r"\AGPA [^ ]+\z"), "gpa")
            .when(text.rlike(r"\AGRE [^ ]+\z"), "gre")
            .when(text.rlike(r"\A[^ ]+ V [^ ]+\z"), "grev")
            .when(text.rlike(r"\A[^ ]+ AW [^ ]+\z"), "greaw")
        )
        return struct(text.alias("text"), score.alias("score"))

    return transform(transform(texts, squeeze), classified)
