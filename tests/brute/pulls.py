"""Reference implementations of the pull jobs, replaying pulls sequentially."""

import hashlib
from collections import Counter

from tests.brute.basics import (
    get_first_valid_posts,
    group_rows,
    sort_rows,
    select_columns,
)
from tests.brute.pages import extract_body_markup, entries_of, parse_records, rows_of


def _is_usable(fetch):
    return fetch["http_status"] == 200 and rows_of(fetch["html"]) is not None


def _get_stored_ids(tables):
    return {post["p_id"] for post in tables["applicants"]}


def _get_pull_pages(tables):
    seen_ids = [max(_get_stored_ids(tables))] if tables["applicants"] else []
    for _, fetches in sorted(
        group_rows(
            sort_rows(tables["pull_pages"], "page", "fetch_id"), "pull_id"
        ).items()
    ):
        latest_fetches = [
            attempts[-1] for attempts in group_rows(fetches, "page").values()
        ]
        watermark, is_void = max(seen_ids, default=None), not all(
            map(_is_usable, latest_fetches)
        )
        is_read = not is_void
        for fetch in latest_fetches:
            text = fetch["html"] if _is_usable(fetch) else None
            records = parse_records(text)
            new_records = [
                record
                for record in records
                if watermark is None or record["id"] > watermark
            ]
            counts = dict(
                n_entries=len(entries_of(text)),
                n_new=len(new_records),
                n_old=len(records) - len(new_records),
            )
            yield dict(
                fetch,
                **counts,
                mark=watermark,
                is_void=is_void,
                is_read=is_read,
                new=new_records
            )
            is_read = is_read and counts["n_entries"] >= 20 and not counts["n_old"]
            seen_ids += [] if is_void else [record["id"] for record in records]


def _added(pages):
    return [
        post
        for _, post in get_first_valid_posts(
            record for page in pages if page["is_read"] for record in page["new"]
        )
    ]


def _iter_fetched_records(tables):
    for fetch in sort_rows(tables["pull_pages"], "fetch_id"):
        if fetch["http_status"] == 200:
            yield from (
                {**record, **select_columns(fetch, "fetch_id pull_id")}
                for record in parse_records(fetch["html"])
            )


def pull_page_stops(tables):
    return [
        select_columns(page, "pull_id page mark n_entries n_new n_old is_void is_read")
        for page in _get_pull_pages(tables)
    ]


def incremental_pull(tables):
    return [
        post
        for pages in group_rows(_get_pull_pages(tables), "pull_id").values()
        for post in _added(pages)
    ]


def pull_summaries(tables):
    fetches_by_pull = group_rows(tables["pull_pages"], "pull_id")
    max_id = max(_get_stored_ids(tables), default=None)
    for pull_id, pages in group_rows(_get_pull_pages(tables), "pull_id").items():
        added_posts = _added(pages)
        max_id = max((post["p_id"] for post in added_posts), default=max_id)
        yield dict(
            pull_id=pull_id,
            started_at=min(fetch["fetched_at"] for fetch in fetches_by_pull[pull_id]),
            n_fetches=len(fetches_by_pull[pull_id]),
            pages_read=sum(page["is_read"] for page in pages),
            rows_added=len(added_posts),
            outcome=(
                "void"
                if pages[0]["is_void"]
                else "loaded" if added_posts else "nothing_new"
            ),
            max_id=max_id,
        )


def pull_then_analysis(tables):
    metrics_after = {
        row["metric"]: row["value"]
        for row in tables.scorecard_of(tables["applicants"] + incremental_pull(tables))
    }
    for row in tables.scorecard_of(tables["applicants"]):
        yield dict(
            select_columns(row, "question_no metric"),
            value_before=row["value"],
            value_after=metrics_after[row["metric"]],
        )


def entries_missed_by_pulls(tables):
    loaded_ids = _get_stored_ids(tables) | {
        post["p_id"] for post in incremental_pull(tables)
    }
    pages_by_fetch_id = {page["fetch_id"]: page for page in _get_pull_pages(tables)}
    for post_id, records in group_rows(_iter_fetched_records(tables), "id").items():
        if post_id in loaded_ids:
            continue
        page = pages_by_fetch_id.get(records[0]["fetch_id"])
        if page is None:
            reason = "superseded"
        elif not page["is_read"]:
            reason = "void_pull" if page["is_void"] else "after_stop"
        else:
            reason = (
                "below_mark"
                if page["mark"] is not None and post_id <= page["mark"]
                else "bad_value"
            )
        yield dict(
            id=post_id,
            n_sightings=len(records),
            **select_columns(records[0], "fetch_id pull_id"),
            reason=reason
        )


def archive_pull_bodies(tables):
    for (pull_id, page), fetches in group_rows(
        sort_rows(tables["pull_pages"], "fetch_id"), "pull_id", "page"
    ).items():
        row = dict(
            pull_id=pull_id,
            page=page,
            n_fetches=len(fetches),
            fetch_id=None,
            body_chars=None,
            body_sha256=None,
        )
        for fetch in filter(_is_usable, fetches):
            body = extract_body_markup(fetch["html"])
            digest = hashlib.sha256(body.encode()).hexdigest()
            row.update(
                fetch_id=fetch["fetch_id"], body_chars=len(body), body_sha256=digest
            )
        yield row


def stream_pull_ingest(tables):
    stored_ids = _get_stored_ids(tables)
    return [
        post
        for _, post in get_first_valid_posts(_iter_fetched_records(tables))
        if post["p_id"] not in stored_ids
    ]


def stream_fetch_health(tables):
    truncate_to_hour = dict(minute=0, second=0, microsecond=0)
    bucketed = [
        dict(fetch, hour=fetch["fetched_at"].replace(**truncate_to_hour))
        for fetch in tables["pull_pages"]
    ]
    for hour, fetches in group_rows(bucketed, "hour").items():
        statuses, usable = Counter(fetch["http_status"] for fetch in fetches), list(
            filter(_is_usable, fetches)
        )
        yield dict(
            hour_start=hour,
            n_fetches=len(fetches),
            n_timeouts=statuses[None],
            n_errors=len(fetches) - statuses[None] - statuses[200],
            n_no_body=statuses[200] - len(usable),
            n_ok=len(usable),
            n_entries=sum(len(entries_of(fetch["html"])) for fetch in usable),
        )
