"""Reference SQL for the results of the load jobs."""

from applytics.plans.common_sql import FIRST_RECORDS, LATEST_RECORDS, POST_COLUMNS

_RESEEDED_COLUMNS = """p_id program university comments date_added url status term us_or_international degree
    gpa gre gre_v gre_aw llm_generated_program llm_generated_university""".split()

BULK_LOAD_JSON = f"SELECT {POST_COLUMNS} FROM {FIRST_RECORDS}"

RESEED_TABLE = f"WITH loaded AS MATERIALIZED ({BULK_LOAD_JSON})\n" + "\nUNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct FROM loaded"""
    for ordinal, column in enumerate(_RESEEDED_COLUMNS, start=1)
)

APPEND_SKIP_EXISTING = f"SELECT {POST_COLUMNS}, batch_id FROM {FIRST_RECORDS} ANTI JOIN applicants USING (p_id)"

UPSERT_LATEST_RECORDS = f"""
WITH latest AS (SELECT {POST_COLUMNS} FROM {LATEST_RECORDS})
SELECT *, 'kept' AS action FROM applicants ANTI JOIN latest USING (p_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN applicants USING (p_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM applicants)
UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM applicants) SEMI JOIN applicants USING (p_id)
"""
