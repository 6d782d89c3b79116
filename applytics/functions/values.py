"""Parsing and formatting of dates, scores and IDs. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    find_in_set,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

from applytics.functions.text import SPACE, trim
from applytics.schemas import MISSING_SCORE, MISSING_TEXT

MONTHS = "January February March April May June July August September October November December".split()

# Stricter than a cast, which would also accept "nan", "1e3" and "3.5f".
_NUMBER = rf"{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)){SPACE}*+"
_DAY_AND_YEAR = "[0-9]{1,2}, (?!0000)[0-9]{4}"
_RESULT_PATH = r"/result/([0-9]{1,18})\z"


def score(text: Column) -> Column:
    """Parse a plain decimal number, mapping ``MISSING_TEXT`` to ``MISSING_SCORE``."""
    return when(text == MISSING_TEXT, MISSING_SCORE).otherwise(
        regexp_extract(text, rf"\A{_NUMBER}\z", 1).try_cast("double")
    )


def format_score(value: Column) -> Column:
    """Format a score so that it round-trips through :func:`score`. Null or missing scores become ``MISSING_TEXT``."""
    default_text = value.cast("string")
    # A double can need up to 325 decimal places.
    fixed_point = call_function("format_number", value, lit("0.0" + "#" * 339))
    formatted = when(default_text.contains("E"), fixed_point).otherwise(default_text)
    return when(value != MISSING_SCORE, formatted).otherwise(MISSING_TEXT)


def parse_labelled_score(text: Column, label: str) -> Column:
    """Parse the number in ``"<label> 3.41"``, falling back to ``MISSING_SCORE``."""
    number = regexp_extract(text, rf"\A\Q{label}\E {_NUMBER}\z", 1).try_cast("double")
    return coalesce(number, lit(MISSING_SCORE))


def short_date(text: Column) -> Column:
    """Parse a date like ``Jun 3, 2026``. The month is case-insensitive."""
    abbreviations = ",".join(month[:3].lower() for month in MONTHS)
    month = find_in_set(
        translate(substring(text, 1, 3), ascii_uppercase, ascii_lowercase),
        lit(abbreviations),
    )
    return when(text.rlike(rf"\A[A-Za-z]{{3}} {_DAY_AND_YEAR}\z"), _date(month, text))


def format_short_date(date: Column) -> Column:
    """Format a date in the years 1 to 9999 like ``Jun 03, 2026``, regardless of the session time zone."""
    month = element_at(lit([name[:3] for name in MONTHS]), F.month(date))
    day = lpad(F.day(date).cast("string"), 2, "0")
    year = lpad(F.year(date).cast("string"), 4, "0")
    return concat(month, lit(" "), day, lit(", "), year)


def parse_lenient_date(text: Column) -> Column:
    """Parse a :func:`short_date` or ``2026-06-03``, allowing padding, an ``Added on`` prefix and full month names."""
    stripped = regexp_replace(trim(text), r"\AAdded on ", "")
    abbreviated = regexp_replace(
        stripped, rf"(?i)\A(?=(...))(?:{'|'.join(MONTHS)}) ", "$1 "
    )
    iso_date = regexp_extract(stripped, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0)
    return coalesce(short_date(abbreviated), iso_date.try_cast("date"))


def parse_export_date(text: Column) -> Column:
    """A date written like ``Added on March 9, 2022``."""
    month_name = regexp_extract(text, rf"\AAdded on ([A-Za-z]+) {_DAY_AND_YEAR}\z", 1)
    month = find_in_set(month_name, lit(",".join(MONTHS)))
    return when(month > 0, _date(month, text))


def infer_latest_date(month_and_day: Column, max_date: Column) -> Column:
    """Resolve text like ``May 26`` to the latest valid date up to ``max_date``, in the same or previous year."""

    def parse_with_year(year: Column) -> Column:
        date = short_date(
            concat(month_and_day, lit(", "), lpad(year.cast("string"), 4, "0"))
        )
        return when(date <= max_date, date)

    return coalesce(
        parse_with_year(F.year(max_date)), parse_with_year(F.year(max_date) - 1)
    )


def extract_id_from_href(href: Column | str) -> Column:
    """Extract the post ID from an href that is exactly ``/result/<id>``."""
    return regexp_extract(href, rf"\A{_RESULT_PATH}", 1).try_cast("long")


def extract_id_from_url(url: Column | str) -> Column:
    """Extract the post ID from a URL that ends in ``/result/<id>``."""
    return regexp_extract(url, _RESULT_PATH, 1).try_cast("long")


def decision_date(status: Column, status_date: Column, decision: str) -> Column:
    """Return ``status_date`` if ``status`` equals ``decision``, else ``MISSING_TEXT``."""
    return when(status == decision, status_date).otherwise(MISSING_TEXT)


def _date(month: Column, date_text: Column) -> Column:
    """Build a date from a month number and text that ends in the day and year.

    Uses a cast because the pattern parser raises on dates that exist only in the Julian calendar.
    """
    day = ltrim(substring(date_text, -8, 2))
    return concat_ws(
        "-", substring(date_text, -4, 4), month.cast("string"), day
    ).try_cast("date")
