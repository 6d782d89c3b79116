"""Reference SQL for the data quality checks."""

from applytics.plans.analysis_sql import ANALYSIS_SCORECARD, scorecard_of
from applytics.plans.common_sql import count_where, trimmed
from applytics.schemas import APPLICANTS_SCHEMA, SCORES

_TEXT_COLUMNS = [
    column
    for column in APPLICANTS_SCHEMA.names
    if column not in ("p_id", "date_added", *SCORES)
]
_SENTINELS = {**dict.fromkeys(_TEXT_COLUMNS, "'None'"), **dict.fromkeys(SCORES, "-1.0")}

SCORE_RANGE_VIOLATIONS = """
SELECT p_id, score, value, if(value > 0, 'high', 'low') AS side, if(value > 0, highest, 0)::DOUBLE AS bound
FROM (UNPIVOT applicants ON gpa, gre, gre_v, gre_aw INTO NAME score VALUE value)
JOIN (VALUES ('gpa', 4), ('gre', 340), ('gre_v', 170), ('gre_aw', 6)) limits(score, highest) USING (score)
WHERE value > highest OR (value < 0 AND value != -1)
"""

GRE_SCALE_MIX = """
SELECT *, n_scores / sum(n_scores) OVER (PARTITION BY year_added) AS share
FROM (
    SELECT year(date_added)::INT AS year_added,
        CASE WHEN gre > 340 THEN 'too_high' WHEN gre >= 260 THEN 'total'
             WHEN gre BETWEEN 130 AND 170 THEN 'section' ELSE 'other' END AS scale,
        count(*) AS n_scores, avg(gre) AS avg_gre
    FROM applicants WHERE gre > 0 GROUP BY ALL
)
"""

COLUMN_COMPLETENESS = "\nUNION ALL ".join(
    f"""SELECT year(date_added)::INT AS year_added, '{column}' AS column_name, count(*) AS n_rows,
        n_rows - count({column}) AS n_null, {count_where(f"{column} = {_SENTINELS.get(column, 'NULL')}")} AS n_marker,
        {count_where(f"length({trimmed(f'{column}::VARCHAR')}) = 0")} AS n_blank,
        n_rows - n_null - n_marker - n_blank AS n_present
    FROM applicants GROUP BY 1"""
    for column in APPLICANTS_SCHEMA.names[1:]
)

DOUBLE_POSTS = """
SELECT p_id, min(p_id) OVER copies AS first_p_id, count(*) OVER copies AS n_copies
FROM applicants
WHERE date_added IS NOT NULL AND (gpa > 0 OR gre > 0 OR gre_v > 0 OR gre_aw > 0 OR comments NOT IN ('', 'None'))
WINDOW copies AS (
    PARTITION BY date_added, program, university, degree, term, status, us_or_international, comments,
        gpa, gre, gre_v, gre_aw
)
QUALIFY p_id > first_p_id
"""

SCORECARD_WITHOUT_DIRT = f"""
WITH cleaned AS MATERIALIZED (
    SELECT * REPLACE (if(gpa > 4, -1, gpa) AS gpa, if(gre > 340, -1, gre) AS gre,
        if(gre_v > 170, -1, gre_v) AS gre_v, if(gre_aw > 6, -1, gre_aw) AS gre_aw)
    FROM applicants ANTI JOIN ({DOUBLE_POSTS}) USING (p_id)
)
SELECT published.*, clean.value AS value_without_dirt
FROM ({ANALYSIS_SCORECARD}) published JOIN ({scorecard_of("cleaned")}) clean USING (question_no, metric)
"""

EXPORT_NULL_BASED_TABLE = f"""
SELECT * REPLACE ({", ".join(f"nullif({column}, {sentinel}) AS {column}" for column, sentinel in _SENTINELS.items())}),
    year(date_added)::INT AS year_added
FROM applicants
"""
