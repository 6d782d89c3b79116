"""Reference table refresh: apply an incremental pull, a merge and a name backfill in sequence."""

from tests.brute.basics import sort_rows, select_columns, to_post
from tests.brute.names import backfill_standard_names
from tests.brute.pulls import incremental_pull
from tests.support import Tables


def refresh_sql_table(tables):
    def get_backfilled_posts():
        merged = Tables(tables.folder, applicants=list(posts.values()))
        name_columns = "llm_generated_program llm_generated_university"
        return [
            posts[row["p_id"]] | select_columns(row, name_columns)
            for row in backfill_standard_names(merged)
        ]

    posts = {}
    for stage, get_changed_posts in {
        "stored": lambda: tables["applicants"],
        "pulled": lambda: incremental_pull(tables),
        "merged": lambda: filter(
            None,
            map(to_post, sort_rows(tables["raw_records"], "scraped_at", "record_no")),
        ),
        "named": get_backfilled_posts,
    }.items():
        posts |= {post["p_id"]: post for post in get_changed_posts()}
        for metric_row in tables.scorecard_of(posts.values()):
            yield dict(
                stage=stage,
                **metric_row,
                table_rows=len(posts),
                max_id=max(posts, default=None)
            )
