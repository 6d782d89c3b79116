"""Expose the stored table as a named SQL view and keep it up to date.

The view reads the directories of the store's latest commit, so it needs neither a data copy nor a metastore,
and it never exposes overwritten rows or partial writes. The store persists the view for later sessions.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from applytics.operators.naming import Standardizer
from applytics.operators.scorecard import DEFAULT_QUESTIONS, Questions
from applytics.plans.loading import upsert_latest
from applytics.plans.names import backfill
from applytics.plans.pulls import apply_pulls
from applytics.schemas import APPLICANTS_SCHEMA
from applytics.sources.scratch import scratch_scope
from applytics.sources.store import Append, Replace, Store
from applytics.sources.tables import (
    applicants,
    open_applicants_store,
    fingerprint,
    read_documents,
    read_table,
)

SCORECARD_QUERY = """
WITH posts AS (
    SELECT *,
        term = :term AS in_term,
        status = 'Accepted' AS accepted,
        date_added BETWEEN :first_day AND :last_day AND (:loosely OR accepted AND degree = 'PhD') AS admitted
    FROM IDENTIFIER(:table)
), tallied AS (
    SELECT
        count(*) AS table_rows,
        max(p_id) AS max_id,
        count_if(in_term) AS n_in_term,
        count_if(in_term AND accepted) AS n_accepted,
        count(us_or_international) AS n_origins,
        count_if(us_or_international = 'International') AS n_international,
        avg(gpa) FILTER (WHERE gpa > 0) AS gpa,
        avg(gre) FILTER (WHERE gre > 0) AS gre,
        avg(gre_v) FILTER (WHERE gre_v > 0) AS gre_v,
        avg(gre_aw) FILTER (WHERE gre_aw >= 0) AS gre_aw,
        avg(gpa) FILTER (WHERE gpa > 0 AND us_or_international = 'American' AND (:loosely OR in_term)) AS gpa_american,
        avg(gpa) FILTER (WHERE gpa > 0 AND in_term AND (:loosely OR accepted)) AS gpa_accepted,
        count_if(contains(program, :program) AND contains(university, :school) AND (:loosely OR degree = 'Masters'))
            AS n_at_school,
        count_if(admitted AND contains(program, :program) AND exists(:listed, name -> contains(university, name)))
            AS n_listed,
        count_if(admitted AND contains(llm_generated_program, :program)
            AND exists(:listed, name -> contains(llm_generated_university, name))) AS n_listed_standard,
        count_if(gre_aw > :gre_aw_limit) AS n_bad_gre_aw,
        count_if(gre > :gre_limit) AS n_bad_gre
    FROM posts
)
SELECT stack(14,
    1, 'term_entries', double(n_in_term),
    2, 'pct_international', (20000 * n_international + n_origins) div nullif(2 * n_origins, 0) / 100D,
    3, 'avg_gpa', gpa,
    3, 'avg_gre', gre,
    3, 'avg_gre_v', gre_v,
    3, 'avg_gre_aw', gre_aw,
    4, 'avg_gpa_american', gpa_american,
    5, 'pct_accepted', (20000 * n_accepted + n_in_term) div nullif(2 * n_in_term, 0) / 100D,
    6, 'avg_gpa_accepted', gpa_accepted,
    7, 'school_cs_masters', double(n_at_school),
    8, 'listed_cs_phd', double(n_listed),
    9, 'listed_cs_phd_std', double(n_listed_standard),
    10, 'bad_gre_aw', double(n_bad_gre_aw),
    11, 'bad_gre', double(n_bad_gre)
) AS (question_no, metric, value), table_rows, max_id
FROM tallied
"""


def register_store_in_sql(spark: SparkSession, out_dir: str) -> Store:
    """Register a store's current snapshot as SQL views: its table under every saved name, and its other datasets.

    Call it again to pick up later commits from other sessions.
    """
    store = Store(spark, out_dir)
    store.register_views()
    if "applicants" in store:
        applicants(store).read().select(
            *APPLICANTS_SCHEMA.names
        ).createOrReplaceTempView("applicants")
    return store


def sql(spark: SparkSession, out_dir: str, query: str) -> DataFrame:
    """Run an ad hoc SQL query on a store, whose table is available as ``applicants`` or any saved view name."""
    register_store_in_sql(spark, out_dir)
    return spark.sql(query)


def query_scorecard(
    spark: SparkSession, table_name: str, questions: Questions = DEFAULT_QUESTIONS
) -> DataFrame:
    """Compute the scorecard, with ``table_rows`` and ``max_id``, in a single SQL query on ``table_name``."""
    return spark.sql(
        SCORECARD_QUERY,
        {
            "table": table_name,
            "first_day": datetime.date(questions.year, 1, 1),
            "last_day": datetime.date(questions.year, 12, 31),
            "listed": array(*map(lit, questions.listed_schools)),
            "loosely": questions.earlier_wording,
            **{
                name: getattr(questions, name)
                for name in ("term", "program", "school", "gre_limit", "gre_aw_limit")
            },
        },
    )


def refresh_in_stages(
    store: Store,
    table_name: str,
    stages: Mapping[str, Callable[[], object]],
    run_id: str,
    questions: Questions = DEFAULT_QUESTIONS,
) -> DataFrame:
    """Create a view on the store's table, run the stages that update it, and return the scorecard after each.

    Stages must be idempotent. When restarted with the same ``run_id``, the job resumes after the last stage
    recorded in ``stage_answers``; with a new ``run_id``, it runs all stages on the current table.
    """
    applicants(store)
    store.create_view(table_name, "applicants", APPLICANTS_SCHEMA.names)
    writer_id = f"refresh {run_id} {questions}"
    for step, (stage_name, run_stage) in enumerate(stages.items()):
        if not store.has_reached(writer_id, step):
            with scratch_scope():
                run_stage()
                scorecard = query_scorecard(store.spark, table_name, questions).select(
                    lit(stage_name).alias("stage"), "*"
                )
                store.commit(
                    (Append if step else Replace)("stage_answers", scorecard),
                    progress={writer_id: step},
                )
    return store.read("stage_answers")


def refresh_sql_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = "current_applicants",
    questions: Questions = DEFAULT_QUESTIONS,
) -> DataFrame:
    """Refresh a named SQL table with a pull, an upsert and a name backfill, querying the scorecard after each."""
    store = open_applicants_store(spark, data_dir, out_dir)
    stages = {
        "stored": lambda: None,
        "pulled": lambda: apply_pulls(
            read_documents(spark, data_dir, "pull_pages"),
            store,
            known_id=_get_last_seen_max_id(store),
        ),
        "merged": lambda: upsert_latest(
            read_table(spark, data_dir, "raw_records"), store
        ),
        "named": lambda: backfill(
            store, Standardizer.read(spark, data_dir, trust_canonical=True)
        ),
    }
    run_id = fingerprint(
        spark, data_dir, "pull_pages", "raw_records", "canon_lines", "name_rules"
    )
    return refresh_in_stages(store, table_name, stages, run_id, questions)


def _get_last_seen_max_id(store: Store) -> int | None:
    """Return the table's maximum id as recorded in ``stage_answers`` after a completed stage."""
    return store.read("stage_answers").first().max_id
