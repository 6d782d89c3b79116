"""Reference SQL queries that define the expected output of the admissions reports."""

from applytics.plans.common_sql import N_ACCEPTED, PCT_ACCEPTED, is_valid_name, percent

TERM_SUMMARY = f"""
SELECT term, count(*) AS n_entries, {N_ACCEPTED} AS n_accepted, {PCT_ACCEPTED} AS pct_accepted,
    avg(gpa) FILTER (gpa > 0 AND us_or_international = 'American') AS avg_gpa_american,
    avg(gpa) FILTER (gpa > 0 AND status = 'Accepted') AS avg_gpa_accepted
FROM applicants GROUP BY term
"""

ORIGIN_SHARES = f"""
SELECT term, degree, us_or_international AS origin, count(*) AS n_entries,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY term, degree)")} AS pct_of_group,
    {PCT_ACCEPTED} AS pct_accepted
FROM applicants WHERE us_or_international IS NOT NULL GROUP BY 1, 2, 3
"""

SCORE_MEANS_CUBE = """
SELECT grouping(term, degree, status)::INT AS totals_over, term, degree, status, count(*) AS n_entries,
    avg(gpa) FILTER (gpa > 0) AS avg_gpa, avg(gre) FILTER (gre > 0) AS avg_gre,
    avg(gre_v) FILTER (gre_v > 0) AS avg_gre_v, avg(gre_aw) FILTER (gre_aw >= 0) AS avg_gre_aw
FROM applicants GROUP BY CUBE (term, degree, status) HAVING count(*) > 0
"""

WATCHLIST_ACCEPTANCES = """
SELECT list_name, year(date_added)::INT AS year_added,
    count(DISTINCT p_id) FILTER (contains(program, 'Computer Science') AND contains(university, fragment)) AS n_raw,
    count(DISTINCT p_id) FILTER (
        contains(llm_generated_program, 'Computer Science') AND contains(llm_generated_university, fragment)
    ) AS n_standard
FROM applicants JOIN watch_lists ON contains(university, fragment) OR contains(llm_generated_university, fragment)
WHERE status = 'Accepted' AND degree = 'PhD' AND date_added IS NOT NULL
GROUP BY 1, 2 HAVING n_raw + n_standard > 0
"""

TOP_SCHOOLS_PER_PROGRAM = f"""
SELECT program, degree,
    row_number() OVER (PARTITION BY program, degree ORDER BY n_accepted DESC, n_entries DESC, university)::INT AS place,
    university, n_accepted, n_entries
FROM (
    SELECT llm_generated_program AS program, degree, llm_generated_university AS university,
        {N_ACCEPTED} AS n_accepted, count(*) AS n_entries
    FROM applicants WHERE {is_valid_name("llm_generated_program")} AND {is_valid_name("llm_generated_university")}
    GROUP BY 1, 2, 3
) WHERE n_accepted > 0 QUALIFY place <= 10
"""

ACCEPTANCE_BY_GPA_BAND = f"""
SELECT degree,
    CASE WHEN gpa IS NULL OR gpa <= 0 THEN 'not_reported' WHEN gpa < 3 THEN 'under_3.0'
         WHEN gpa < 3.25 THEN '3.0_3.25' WHEN gpa < 3.5 THEN '3.25_3.5' WHEN gpa < 3.75 THEN '3.5_3.75'
         WHEN gpa <= 4 THEN '3.75_4.0' ELSE 'over_4.0' END AS gpa_band,
    count(*) AS n_entries, {N_ACCEPTED} AS n_accepted, {PCT_ACCEPTED} AS pct_accepted
FROM applicants GROUP BY 1, 2
"""

DECISION_SEASON_CURVE = """
SELECT *, (sum(n_entries) OVER (PARTITION BY term, status ORDER BY week_start))::BIGINT AS n_so_far,
    n_so_far / sum(n_entries) OVER (PARTITION BY term, status) AS share_so_far
FROM (
    SELECT term, status, date_trunc('week', date_added)::DATE AS week_start, count(*) AS n_entries
    FROM applicants WHERE date_added IS NOT NULL GROUP BY ALL
)
"""

YEAR_OVER_YEAR_ACCEPTANCE = f"""
WITH seasons AS (
    SELECT llm_generated_university AS university, split_part(term, ' ', 1) AS season,
        try_cast(right(term, 4) AS INT) AS term_year, count(*) AS n_entries, {PCT_ACCEPTED} AS pct_accepted
    FROM applicants
    WHERE regexp_full_match(term, '(Fall|Spring|Summer|Winter) [0-9]{{4}}') AND {is_valid_name("llm_generated_university")}
    GROUP BY 1, 2, 3
)
SELECT s.*, coalesce(p.n_entries, 0) AS prev_entries, p.pct_accepted AS prev_pct_accepted
FROM seasons s
LEFT JOIN seasons p ON p.university = s.university AND p.season = s.season AND p.term_year = s.term_year - 1
"""
