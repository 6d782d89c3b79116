"""Reference SQL for the scorecard queries."""

from applytics.plans.common_sql import count_where, percent

_SCHOOLS_PATTERN = "Gallowfen University|Xandrel Institute of Technology|XIT|Stavenmoor University|Carrowick Mell"
_MATCHES_RAW_NAMES = f"contains(program, 'Computer Science') AND regexp_matches(university, '{_SCHOOLS_PATTERN}')"
_MATCHES_STANDARD_NAMES = f"contains(llm_generated_program, 'Computer Science') AND regexp_matches(llm_generated_university, '{_SCHOOLS_PATTERN}')"
_IS_SCHOOL_CS = (
    "contains(program, 'Computer Science') AND contains(university, 'Thornmere Vale')"
)
_IS_ACCEPTED_PHD = "status = 'Accepted' AND degree = 'PhD' AND year(date_added) = 2026"
_IS_INTERNATIONAL = "us_or_international = 'International'"
_IN_TERM = "term = 'Fall 2026'"

_METRICS = [
    (1, "term_entries", count_where(_IN_TERM)),
    (
        2,
        "pct_international",
        percent(count_where(_IS_INTERNATIONAL), "count(us_or_international)"),
    ),
    (3, "avg_gpa", "avg(gpa) FILTER (gpa > 0)"),
    (3, "avg_gre", "avg(gre) FILTER (gre > 0)"),
    (3, "avg_gre_v", "avg(gre_v) FILTER (gre_v > 0)"),
    (3, "avg_gre_aw", "avg(gre_aw) FILTER (gre_aw >= 0)"),
    (
        4,
        "avg_gpa_american",
        f"avg(gpa) FILTER (gpa > 0 AND us_or_international = 'American' AND {_IN_TERM})",
    ),
    (
        5,
        "pct_accepted",
        percent(
            count_where(f"status = 'Accepted' AND {_IN_TERM}"), count_where(_IN_TERM)
        ),
    ),
    (
        6,
        "avg_gpa_accepted",
        f"avg(gpa) FILTER (gpa > 0 AND status = 'Accepted' AND {_IN_TERM})",
    ),
    (7, "school_cs_masters", count_where(f"degree = 'Masters' AND {_IS_SCHOOL_CS}")),
    (8, "listed_cs_phd", count_where(f"{_IS_ACCEPTED_PHD} AND {_MATCHES_RAW_NAMES}")),
    (
        9,
        "listed_cs_phd_std",
        count_where(f"{_IS_ACCEPTED_PHD} AND {_MATCHES_STANDARD_NAMES}"),
    ),
    (10, "bad_gre_aw", count_where("gre_aw > 6")),
    (11, "bad_gre", count_where("gre > 340")),
]

_LEGACY_METRICS = [
    (
        4,
        "avg_gpa_american",
        "avg(gpa) FILTER (gpa > 0 AND us_or_international = 'American')",
    ),
    (6, "avg_gpa_accepted", f"avg(gpa) FILTER (gpa > 0 AND {_IN_TERM})"),
    (7, "school_cs_masters", count_where(_IS_SCHOOL_CS)),
    (
        8,
        "listed_cs_phd",
        count_where(f"year(date_added) = 2026 AND {_MATCHES_RAW_NAMES}"),
    ),
    (
        9,
        "listed_cs_phd_std",
        count_where(f"year(date_added) = 2026 AND {_MATCHES_STANDARD_NAMES}"),
    ),
]


def scorecard_of(table: str, metrics=_METRICS) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {question_no} AS question_no, '{name}' AS metric, ({expr})::DOUBLE AS value FROM {table}"
        for question_no, name, expr in metrics
    )


ANALYSIS_SCORECARD = scorecard_of("applicants")

SCORECARD_CHECKS = rf"""
SELECT metric, value,
    CASE WHEN metric LIKE 'pct%' THEN 'percent_format'
         WHEN metric LIKE 'avg%' OR question_no = 1 THEN 'positive' ELSE 'non_negative' END AS check_name,
    coalesce(CASE check_name WHEN 'positive' THEN value > 0 WHEN 'non_negative' THEN value >= 0
             ELSE regexp_full_match(printf('%.2f', value), '[0-9]+(\.[0-9]{{1,2}})?') END, false) AS passed
FROM ({ANALYSIS_SCORECARD})
"""

SCORECARD_WORDING_DIFF = f"""
SELECT question_no, metric, earlier.value AS earlier_value, final.value AS final_value
FROM ({scorecard_of("applicants", _LEGACY_METRICS)}) earlier
JOIN ({ANALYSIS_SCORECARD}) final USING (question_no, metric)
"""

SCORECARD_HISTORY = f"""
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date_added)), max(date_added), INTERVAL 1 MONTH)))
        AS month_end
    FROM applicants
), wide AS (
    SELECT month_end, {", ".join(f"({expr})::DOUBLE AS {name}" for _, name, expr in _METRICS)}
    FROM months JOIN applicants ON date_added <= month_end GROUP BY month_end
)
FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (month_end))))
"""

RAW_VS_STANDARD_GAP = f"""
SELECT p_id, CASE WHEN {_MATCHES_RAW_NAMES} THEN 'raw_only' ELSE 'standard_only' END AS side,
    program, university, llm_generated_program, llm_generated_university
FROM applicants
WHERE {_IS_ACCEPTED_PHD} AND coalesce({_MATCHES_RAW_NAMES}, false) != coalesce({_MATCHES_STANDARD_NAMES}, false)
"""
