"""HTML element-tree parser and reference implementations of the page archive jobs."""

import html
import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from tests.brute.basics import (
    POST_COLUMNS,
    get_first_valid_posts,
    sort_rows,
    select_columns,
)


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def all(self, tag):
        child_elements = (
            child for child in self.children if isinstance(child, Element)
        )
        return [
            match
            for child in child_elements
            for match in [child] * (child.tag == tag) + child.all(tag)
        ]

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def text(self):
        return re.sub(
            r"&#?\w+;", lambda entity: html.unescape(entity[0]), self.raw_text()
        )


class _BodyParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open, self.body = [], None

    def handle_starttag(self, tag, attrs):
        if self.body is None and (self.open or tag == "tbody"):
            element = Element(
                tag, {name: html.unescape(value or "") for name, value in attrs}
            )
            self.handle_data(element)
            self.open.append(element)

    def handle_endtag(self, tag):
        if self.open:
            closed = self.open.pop()
            self.body = None if self.open else closed

    def handle_data(self, data):
        if self.open:
            self.open[-1].children.append(data)


@cache
def rows_of(page_html):
    """Return (kind, entry_no, element) for each row of the table body, or None if the page has no table body."""
    parser = _BodyParser()
    parser.feed((page_html or "").replace("&", "&amp;"))
    if parser.body is None:
        return None
    rows, entry_no = [], 0
    for row in parser.body.all("tr"):
        checks = {
            "primary": len(row.all("td")) >= 2,
            "comment": row.all("p"),
            "secondary": len(row.all("div")) >= 4,
        }
        kind = next((kind for kind, matched in checks.items() if matched), "ad")
        entry_no += kind == "primary"
        rows.append((kind, entry_no, row))
    return rows


def extract_body_markup(page_html):
    masked_html = re.sub(
        r"(?s)<!--.*?-->", lambda comment: " " * len(comment[0]), page_html
    )
    body = re.search(r"(?s)<tbody[\s>].*?</tbody\s*>", masked_html)
    return page_html[body.start() : body.end()]


def score_of(tokens):
    if len(tokens) == 2:
        return {"GPA": "gpa", "GRE": "gre"}.get(tokens[0])
    return {"V": "grev", "AW": "greaw"}.get(tokens[1]) if len(tokens) == 3 else None


@cache
def entries_of(page_html):
    """Return each entry's entry_no and id, with either a reject reason or its parsed record and score boxes."""
    rows, entries = rows_of(page_html) or [], []
    for entry_no, primary in (
        (number, row) for kind, number, row in rows if kind == "primary"
    ):
        rows_by_kind = {
            kind: row for kind, number, row in reversed(rows) if number == entry_no
        }
        cells = primary.all("td")
        href = (
            cells[4].all("a")[0].attributes.get("href", "")
            if len(cells) > 4 and cells[4].all("a")
            else ""
        )
        entry = {
            "entry_no": entry_no,
            "id": int(href[8:]) if re.fullmatch("/result/[0-9]{1,18}", href) else None,
        }
        entry["reason"] = _get_reject_reason(cells, entry["id"], rows_by_kind)
        if not entry["reason"]:
            entry["boxes"] = [
                div.text().split() for div in rows_by_kind["secondary"].all("div")[4:]
            ]
            entry["record"] = _build_record(entry, cells, href, rows_by_kind)
        entries.append(entry)
    return entries


def parse_records(page_html):
    return [
        {"entry_no": entry["entry_no"], **entry["record"]}
        for entry in entries_of(page_html)
        if not entry["reason"]
    ]


def _get_reject_reason(cells, post_id, rows_by_kind):
    if len(cells) < 5:
        return "cells"
    reject_conditions = {
        "spans": len(cells[1].all("span")) < 2,
        "status": " on " not in cells[3].text(),
        "link": post_id is None,
        "no_secondary": "secondary" not in rows_by_kind,
    }
    return next(
        (reason for reason, applies in reject_conditions.items() if applies), None
    )


def _build_record(entry, cells, href, rows_by_kind):
    program, degree = (span.text().strip() for span in cells[1].all("span")[:2])
    status, status_date = (part.strip() for part in cells[3].text().split(" on ")[:2])
    term, origin = (div.text() for div in rows_by_kind["secondary"].all("div")[2:4])
    scores = {score_of(tokens): tokens[-1] for tokens in entry["boxes"] if tokens}
    return dict(
        id=entry["id"],
        program=re.sub(
            "[A-Za-z]+(?:'[A-Za-z]+)?",
            lambda word: word[0][0].upper() + word[0][1:].lower(),
            program,
        ),
        university=cells[0].text().strip(),
        comments=(
            rows_by_kind["comment"].all("p")[0].text()
            if "comment" in rows_by_kind
            else "None"
        ),
        date_added=cells[2].text().strip(),
        url=f"https://results.example{href}",
        status=status,
        status_date=status_date,
        accepted=status_date if status == "Accepted" else "None",
        rejected=status_date if status == "Rejected" else "None",
        term=term,
        us_international=origin,
        degree=degree,
        **{
            score: scores.get(score, "None")
            for score in ("gpa", "gre", "grev", "greaw")
        },
        llm_generated_program="None",
        llm_generated_university="None",
    )


def _get_archive_pages(tables):
    return [
        (page["page"], page["html"])
        for page in sort_rows(tables["page_archive"], "page")
    ]


def full_scrape_to_json(tables):
    return [
        {"page": page, **record}
        for page, text in _get_archive_pages(tables)
        for record in parse_records(text)
    ]


def page_rows(tables):
    for page, text in _get_archive_pages(tables):
        for row_no, (kind, entry_no, row) in enumerate(rows_of(text) or [], start=1):
            yield dict(
                page=page,
                row_no=row_no,
                kind=kind,
                entry_no=entry_no,
                row_text=" ".join(row.text().split()),
            )


def page_rejects(tables):
    for page, text in _get_archive_pages(tables):
        if rows_of(text) is None:
            yield dict(page=page, entry_no=0, reason="no_body", id=None)
        yield from (
            {"page": page, **select_columns(entry, "entry_no reason id")}
            for entry in entries_of(text)
            if entry["reason"]
        )


def page_layout_check(tables):
    for page, text in _get_archive_pages(tables):
        has_body, rows = rows_of(text) is not None, rows_of(text) or []
        kinds = [kind for kind, _, _ in rows]
        ad_positions = [entry_no for kind, entry_no, _ in rows if kind == "ad"]
        n_entries = kinds.count("primary")
        yield dict(
            page=page,
            has_body=has_body,
            n_rows=len(rows),
            n_entries=n_entries,
            n_comments=kinds.count("comment"),
            n_ads=len(ad_positions),
            is_full=n_entries == 20,
            ads_in_place=has_body
            and ad_positions == [10, 10] * (n_entries > 10) + [20] * (n_entries >= 20),
        )


def ignored_score_boxes(tables):
    for page, text in _get_archive_pages(tables):
        for entry in entries_of(text):
            for box_no, tokens in enumerate(entry.get("boxes", []), start=1):
                score = score_of(tokens)
                if not score or score in map(score_of, entry["boxes"][box_no:]):
                    location = dict(
                        page=page,
                        entry_no=entry["entry_no"],
                        box_no=box_no,
                        id=entry["id"],
                    )
                    yield dict(
                        location,
                        box_text=" ".join(tokens),
                        reason="overwritten" if score else "unknown",
                    )


def listing_order_breaks(tables):
    first_pages, prev_id = {}, None
    for record in full_scrape_to_json(tables):
        is_duplicate = record["id"] in first_pages
        first_page = first_pages.setdefault(record["id"], record["page"])
        if is_duplicate or (prev_id is not None and record["id"] > prev_id):
            kind = "repeat" if is_duplicate else "out_of_order"
            yield dict(
                select_columns(record, "page entry_no id"),
                prev_id=prev_id,
                kind=kind,
                first_page=first_page,
            )
        prev_id = record["id"]


def reconcile_archive_with_table(tables):
    stored_by_id = {post["p_id"]: post for post in tables["applicants"]}
    for record, post in get_first_valid_posts(full_scrape_to_json(tables)):
        stored = stored_by_id.get(post["p_id"])
        diff_columns = stored and ",".join(
            column for column in POST_COLUMNS[:-2] if stored[column] != post[column]
        )
        verdict = {None: "missing", "": "same"}.get(diff_columns, "different")
        yield dict(
            p_id=post["p_id"],
            page=record["page"],
            verdict=verdict,
            differing=diff_columns,
        )
