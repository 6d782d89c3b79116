"""Reference implementations of record parsing and loading, plus shared helpers."""

import contextlib
import datetime
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

POST_COLUMNS = """p_id program university comments date_added url status term us_or_international
    gpa gre gre_v gre_aw degree llm_generated_program llm_generated_university""".split()


def group_rows(rows, *key):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[key[0]] if len(key) == 1 else tuple(row[column] for column in key)
        ].append(row)
    return groups


def sort_rows(rows, *key):
    return sorted(rows, key=lambda row: [row[column] for column in key])


def select_columns(row, columns):
    return {column: row[column] for column in columns.split()}


def percent(part, total):
    return (
        float((Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP))
        if total
        else None
    )


def to_date(text):
    if text and re.fullmatch(r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", text):
        try:
            return datetime.datetime.strptime(text, "%b %d, %Y").date()
        except ValueError:
            pass
    return None


def to_score(text):
    if text == "None":
        return -1.0
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip())
        else None
    )


def to_post(record):
    """Parse a raw record into a typed row, or return None if it has an invalid value."""
    parsed = {
        "p_id": record["id"],
        "date_added": to_date(record["date_added"]),
        **{
            column: to_score(record[column.replace("_", "")])
            for column in ("gpa", "gre", "gre_v", "gre_aw")
        },
    }
    if None in parsed.values():
        return None
    merged = {**record, **parsed, "us_or_international": record["us_international"]}
    return {column: merged[column] for column in POST_COLUMNS}


def get_first_valid_posts(records):
    """Return the first valid record for each id, paired with its typed row."""
    first_by_id = {}
    for record in records:
        if post := to_post(record):
            first_by_id.setdefault(record["id"], (record, post))
    return list(first_by_id.values())


def strict_batch_load(tables):
    stored_ids = {post["p_id"] for post in tables["applicants"]}
    for batch_id, records in sorted(
        group_rows(tables["raw_records"], "batch_id").items()
    ):
        ids = {record["id"] for record in records}
        if not all(map(to_post, records)):
            outcome = "bad_value"
        elif len(ids) < len(records):
            outcome = "repeated_id"
        elif ids & stored_ids:
            outcome = "stored_id"
        else:
            outcome = "committed"
            stored_ids |= ids
        max_id = max(stored_ids, default=None)
        yield dict(
            batch_id=batch_id,
            n_records=len(records),
            outcome=outcome,
            table_rows=len(stored_ids),
            max_id=max_id,
        )


def list_receipts(tables):
    """Yield the load outcome of every item when each batch is loaded as one JSON array."""
    posts_by_id = {post["p_id"]: post for post in tables["applicants"]}
    stored_ids = set(posts_by_id)
    for batch_id, records in sorted(
        group_rows(sort_rows(tables["raw_records"], "record_no"), "batch_id").items()
    ):
        for item_no, record in enumerate(records, start=1):
            post, post_id = to_post(record), record["id"]
            outcome = (
                "stored_id"
                if post_id in stored_ids
                else "repeated_id" if post_id in posts_by_id else "loaded"
            )
            matches_table = post and posts_by_id.setdefault(post_id, post) == post
            load_result = dict(
                outcome=outcome if post else "bad_value", matches_table=matches_table
            )
            yield dict(batch_id=batch_id, item_no=item_no, id=post_id, **load_result)


def recover_quarantined_records(tables):
    records = {
        record["record_no"]: record
        for record in sort_rows(tables["raw_records"], "record_no")
    }.values()
    known_ids = {
        post["p_id"]
        for post in [*tables["applicants"], *filter(None, map(to_post, records))]
    }
    recovered_ids = set()
    for record in (record for record in records if not to_post(record)):
        date = _repair_date(
            (record["date_added"] or "").strip().removeprefix("Added on ")
        )
        raw_scores = {
            column: record[column.replace("_", "")] or ""
            for column in ("gpa", "gre", "gre_v", "gre_aw")
        }
        scores = {
            column: to_score(text.strip().replace(",", "."))
            for column, text in raw_scores.items()
        }
        if record["id"] is None or not date:
            outcome = "no_id" if record["id"] is None else "bad_date"
        elif record["id"] in known_ids:
            outcome = "known_id"
        else:
            outcome = "repeated_id" if record["id"] in recovered_ids else "recovered"
            recovered_ids.add(record["id"])
        filled_scores = {
            column: -1.0 if score is None else score for column, score in scores.items()
        }
        n_invalid_scores = list(scores.values()).count(None)
        yield dict(
            select_columns(record, "record_no id"),
            outcome=outcome,
            date_added=date,
            **filled_scores,
            n_scores_lost=n_invalid_scores,
        )


def _repair_date(text):
    for pattern, date_format in (
        (r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text):
            with contextlib.suppress(ValueError):
                return datetime.datetime.strptime(text, date_format).date()
    return to_date(text)
