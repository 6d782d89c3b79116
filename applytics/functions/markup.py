"""Native Spark expressions that extract elements and text from well-nested, lowercase HTML.

The patterns use possessive quantifiers, so they run in linear time and constant stack space on pages of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
)

_NAMED_REFERENCES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\xa0",
}
_REFERENCE = "|".join([*_NAMED_REFERENCES, "&#[0-9]++;", "&#[xX][0-9a-fA-F]++;"])

# HTML decodes the numeric references 128 to 159 as Windows-1252 characters.
_CONTROL_CODES = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

_COMMENT = "<!--(?s:.*?)-->"


def opening_tag_pattern(tag: str) -> str:
    """Return a regex for an opening tag; ``opening_tag_pattern("p")`` does not match ``<path>``."""
    return rf"<{tag}(?:\s[^>]*)?+>"


def closing_tag_pattern(tag: str) -> str:
    """Return a regex for a closing tag."""
    return rf"</{tag}\s*>"


def until_tags_pattern(*tags: str) -> str:
    """Return a regex for all markup before the next occurrence of any of ``tags``, given as ``td`` or ``/td``."""
    return rf"(?>[^<]*)(?:<(?!(?:{'|'.join(tags)})[\s>])[^<]*)*+"


def extract_first_element(html: Column | str, tag: str) -> Column:
    """Extract the raw HTML of the first ``tag`` element outside comments; empty if it is missing or unclosed."""

    def skip_until(stop_tag: str) -> str:
        return rf"(?>[^<]*)(?:(?:<(?!{stop_tag}[\s>]|!--)|{_COMMENT})[^<]*)*+"

    element_pattern = (
        f"{opening_tag_pattern(tag)}{skip_until('/' + tag)}{closing_tag_pattern(tag)}"
    )
    return regexp_extract(
        coalesce(html, lit("")), rf"\A{skip_until(tag)}({element_pattern})", 1
    )


def normalized(column: str) -> Column:
    """Strip HTML comments and expand self-closing tags, so ``<div/>`` becomes ``<div></div>``."""
    expanded = regexp_replace(column, r"<([a-z]++)([^<>]*)/>", "<$1$2></$1>")
    return regexp_replace(
        when(col(column).contains("/>"), expanded).otherwise(col(column)), _COMMENT, ""
    )


def extract_inner_html(markup: Column | str, tag: str) -> Column:
    """Extract the inner HTML of every ``tag`` element, for tags that do not nest, such as rows and cells."""
    return regexp_extract_all(
        markup, lit(f"{opening_tag_pattern(tag)}({until_tags_pattern('/' + tag)})"), 1
    )


def extract_nested_inner_html(markup: Column | str, tag: str, skip: int = 0) -> Column:
    """Extract the inner HTML of possibly nested ``tag`` elements in document order, omitting the first ``skip``."""
    tag_lookahead = f"(?={opening_tag_pattern(tag)}|{closing_tag_pattern(tag)})"

    def accumulate(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + when(piece.startswith("</"), -1).otherwise(1)
        inner = when(depth > 0, concat(acc["inner"], piece)).otherwise(acc["inner"])
        return when(
            acc["depth"] > 0, struct(depth.alias("depth"), inner.alias("inner"))
        ).otherwise(acc)

    def truncate_at_closing_tag(remainder: Column) -> Column:
        pieces = split(concat(lit(" "), remainder), tag_lookahead)
        initial = struct(
            lit(1).alias("depth"), substr(pieces[0], lit(2)).alias("inner")
        )
        return aggregate(F.slice(pieces, 2, size(pieces)), initial, accumulate)["inner"]

    # A leaf element's content is captured directly. An element with children captures the rest of
    # the markup, which is then truncated at the matching closing tag.
    leaf_pattern = f"{until_tags_pattern(tag, '/' + tag)}(?={closing_tag_pattern(tag)})"
    matches = regexp_extract_all(
        markup, lit(f"{opening_tag_pattern(tag)}(?=({leaf_pattern}|(?s:.*+)))"), 1
    )
    selected = F.filter(matches, lambda _, index: index >= skip) if skip else matches
    return transform(
        selected,
        lambda inner: when(
            inner.contains(f"<{tag}"), truncate_at_closing_tag(inner)
        ).otherwise(inner),
    )


def extract_first_attribute(markup: Column | str, tag: str, attribute: str) -> Column:
    """Extract an attribute of the first ``tag`` element without decoding it; empty if it is missing."""
    return regexp_extract(
        regexp_extract(markup, opening_tag_pattern(tag), 0),
        rf'\s{attribute}\s*=\s*"([^"]*)"',
        1,
    )


def text_of(markup: Column) -> Column:
    """Extract the text content: strip tags without adding separators and decode character references once."""
    stripped = regexp_replace(markup, "<[/A-Za-z][^<>]*>", "")
    pieces = regexp_extract_all(stripped, lit(f"[^&]++|{_REFERENCE}|&"), 0)
    return (
        when(markup.contains("&"), array_join(transform(pieces, _decode_reference), ""))
        .when(markup.contains("<"), stripped)
        .otherwise(markup)
    )


def _decode_reference(piece: Column) -> Column:
    decoded = when(piece.startswith("&#"), _decode_numeric_reference(piece))
    for reference, character in _NAMED_REFERENCES.items():
        decoded = decoded.when(piece == reference, character)
    return decoded.otherwise(piece)


def _decode_numeric_reference(reference: Column) -> Column:
    from_hex = conv(regexp_extract(reference, r"&#[xX]0*(\w{1,6});", 1), 16, 10)
    code_point = coalesce(
        from_hex, regexp_extract(reference, r"&#0*(\d{1,7});", 1)
    ).try_cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    return when(
        is_valid, translate(character, _CONTROL_CODES, _WINDOWS_1252)
    ).otherwise(chr(0xFFFD))
