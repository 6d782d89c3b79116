"""Reference implementations of the file upload and model reply jobs, using the standard library JSON parser."""

import datetime
import json
import re
from collections import Counter, defaultdict
from itertools import product

from tests.brute.basics import (
    POST_COLUMNS,
    group_rows,
    sort_rows,
    percent,
    select_columns,
    to_score,
)
from tests.brute.names import generate_standard_names, split, standard

INVALID = object()
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def parse_envelope(payload):
    match parse_json(payload):
        case list(items):
            return "list", items
        case {"rows": list(items)}:
            return "rows", items
        case value:
            return "invalid" if value is INVALID else "other", []


def objects(tables):
    for file in sort_rows(tables["record_files"], "file_id"):
        for row_no, item in enumerate(parse_envelope(file["payload"])[1], start=1):
            if isinstance(item, dict):
                yield dict(file_id=file["file_id"], row_no=row_no), item


def string(item, key, default=None):
    return item[key] if isinstance(item.get(key), str) else default


def answer(reply):
    body, closing_brace, _ = (reply or "").partition("{")[2].partition("}")
    parsed = parse_json("{" + body + closing_brace)
    if parsed is INVALID:
        return None
    names = {
        kind: parsed.get(f"standardized_{kind}", "")
        for kind in ("program", "university")
    }
    is_usable = all(isinstance(name, str | None) for name in names.values())
    return (
        {kind: str(name).strip() for kind, name in names.items()} if is_usable else None
    )


def file_envelope_audit(tables):
    for file in tables["record_files"]:
        shape, items = parse_envelope(file["payload"])
        n_objects = sum(isinstance(item, dict) for item in items)
        yield dict(
            file_id=file["file_id"],
            shape=shape,
            n_items=len(items),
            n_objects=n_objects,
        )


def file_key_profile(tables):
    file_ids_by_key_type = defaultdict(list)
    for location, item in objects(tables):
        for key, value in item.items():
            file_ids_by_key_type[key, TYPE_NAMES.get(type(value), "number")].append(
                location["file_id"]
            )
    for (key, kind), file_ids in file_ids_by_key_type.items():
        yield dict(
            key_name=key,
            value_type=kind,
            n_objects=len(file_ids),
            n_files=len(set(file_ids)),
            first_file_id=min(file_ids),
        )


def import_old_exports(tables):
    posts = {}
    for _, item in objects(tables):
        id_match = re.search(r"/result/([0-9]{1,18})\Z", string(item, "url", ""))
        date = _parse_export_date(item)
        if id_match and date:
            posts[int(id_match[1])] = dict(
                p_id=int(id_match[1]),
                **split(tables, string(item, "program", "")),
                date_added=date,
                status=string(item, "status", "None").split(" on ")[0].strip(),
                term=string(item, "term", "None"),
                us_or_international=string(item, "US/International", "None"),
                degree=string(item, "Degree", "None"),
                **{
                    key.lower().replace(" ", "_"): _parse_export_score(item, key)
                    for key in ("GPA", "GRE", "GRE V", "GRE AW")
                },
            )
    return posts.values()


def standardize_files_to_jsonl(tables):
    latest_replies = {
        row["program_text"]: row["reply"]
        for row in sort_rows(tables["model_replies"], "reply_id")
    }
    for location, item in objects(tables):
        text = string(item, "program", "")
        names = generate_standard_names(
            tables, answer(latest_replies.get(text)) or split(tables, text)
        )
        yield dict(location, program_text=text, url=string(item, "url"), **names)


def stream_standardize_files(tables):
    for location, item in objects(tables):
        names = split(tables, string(item, "program", ""))
        if names["university"] == "Unknown":
            names = dict(names, university=string(item, "university", "Unknown"))
        yield dict(location, **generate_standard_names(tables, names))


def infer_missing_replies(tables):
    answered_texts = {
        row["program_text"]
        for row in tables["model_replies"]
        if row["reply"] is not None
    }
    for text, n_rows in _count_program_texts(tables).items():
        if text not in answered_texts:
            yield dict(program_text=text, n_rows=n_rows, **split(tables, text))


def split_program_text(tables):
    for text, rows in group_rows(tables["model_replies"], "program_text").items():
        yield dict(program_text=text, n_requests=len(rows), **split(tables, text))


def parse_model_replies(tables):
    for row in tables["model_replies"]:
        names = answer(row["reply"])
        source = "model" if names else "rules"
        yield dict(
            reply_id=row["reply_id"],
            source=source,
            **(names or split(tables, row["program_text"])),
        )


def reply_consistency(tables):
    for text, rows in group_rows(
        sort_rows(tables["model_replies"], "reply_id"), "program_text"
    ).items():
        # Counter breaks ties by insertion order, so iterate in reverse to prefer the latest reply.
        votes = Counter(
            tuple(names.values())
            for row in reversed(rows)
            if (names := answer(row["reply"]))
        )
        if len(votes) > 1:
            (program, university), n_votes = votes.most_common(1)[0]
            counts = dict(
                n_replies=len(rows), n_usable=votes.total(), n_answers=len(votes)
            )
            yield dict(
                program_text=text,
                **counts,
                program=program,
                university=university,
                n_votes=n_votes,
            )


def model_vs_rules_accuracy(tables):
    latest_replies = {
        row["program_text"]: row["reply"]
        for row in sort_rows(tables["model_replies"], "reply_id")
    }
    outcomes = defaultdict(Counter)
    for row, kind, source in product(
        tables["name_labels"], ("program", "university"), ("model", "rules")
    ):
        text = row["program_text"]
        label = row[f"true_{kind}"]
        names = (
            answer(latest_replies.get(text))
            if source == "model"
            else split(tables, text)
        )
        if text not in latest_replies:
            outcome = "unasked"
        elif not names:
            outcome = "unusable"
        else:
            outcome = (
                "right" if standard(tables, kind, names[kind])[0] == label else "wrong"
            )
        outcomes[kind, source][outcome] += label is not None
    for (kind, source), counts in outcomes.items():
        count_columns = {
            f"n_{outcome}": counts[outcome]
            for outcome in ("unasked", "unusable", "wrong", "right")
        }
        pct_right = percent(counts["right"], counts.total() - counts["unasked"])
        yield dict(
            kind=kind,
            source=source,
            n_labels=counts.total(),
            **count_columns,
            pct_right=pct_right,
        )


def appended_uploads(tables):
    stored_ids = {post["p_id"] for post in tables["applicants"]}
    items = list(objects(tables))
    latest_by_id = {}
    for (_, item), standardized in zip(items, standardize_files_to_jsonl(tables)):
        if (
            id_match := re.search(r"/result/([0-9]{1,18})\Z", standardized["url"] or "")
        ) and _parse_export_date(item):
            latest_by_id[int(id_match[1])] = dict(
                standardized, comments=string(item, "comments", "None")
            )
    for post in import_old_exports(tables):
        if post["p_id"] not in stored_ids:
            yield select_columns(
                post | latest_by_id[post["p_id"]],
                " ".join([*POST_COLUMNS, "file_id", "row_no"]),
            )


def _count_program_texts(tables):
    return Counter(string(item, "program", "") for _, item in objects(tables))


def _parse_export_date(item):
    text = string(item, "date_added", "")
    if re.fullmatch(r"Added on [A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}", text):
        try:
            return datetime.datetime.strptime(text, "Added on %B %d, %Y").date()
        except ValueError:
            pass
    return None


def _parse_export_score(item, key):
    text = string(item, key, "")
    score = to_score(text[len(key) + 1 :]) if text.startswith(f"{key} ") else None
    return -1.0 if score is None else score
