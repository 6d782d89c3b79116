"""Reference SQL for the name queries that do not use fuzzy matching."""

from applytics.plans.common_sql import trimmed

NAME_TABLES = f"""
WITH names AS (
    SELECT kind, {trimmed("line")} AS name, count(*) AS n_lines
    FROM canon_lines WHERE kind IN ('program', 'university') AND name != '' GROUP BY ALL
), typed AS (
    SELECT 'program' AS kind, {trimmed("program")} AS name, {trimmed("llm_generated_program")} AS renamed
    FROM applicants
    UNION ALL SELECT 'university', {trimmed("university")}, {trimmed("llm_generated_university")} FROM applicants
)"""

LOAD_CANON_LISTS = f"""{NAME_TABLES}
SELECT kind, name, n_lines, count(typed.name) AS n_posts FROM names LEFT JOIN typed USING (kind, name) GROUP BY ALL
"""
