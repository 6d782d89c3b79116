"""Reference SQL for the exact distribution queries."""

from applytics.plans.common_sql import is_valid_name

ACCEPTED_SCORE_QUARTILES = f"""
SELECT llm_generated_university AS university, degree, score, count(*) AS n_scores,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3
FROM (UNPIVOT applicants ON gpa, gre, gre_v, gre_aw INTO NAME score VALUE value)
WHERE status = 'Accepted' AND {is_valid_name("llm_generated_university")} AND if(score = 'gre_aw', value >= 0, value > 0)
GROUP BY 1, 2, 3
"""

GPA_STANDING = """
SELECT p_id, count(peer) OVER school AS n_peers,
    count(peer) OVER (school ORDER BY gpa) - count(peer) OVER (PARTITION BY university, degree, gpa) AS n_below,
    n_below / nullif(n_peers, 0) AS share_below
FROM (SELECT *, CASE WHEN status = 'Accepted' THEN 1 END AS peer FROM applicants)
WHERE gpa > 0 AND gpa <= 4 AND university IS NOT NULL AND degree IS NOT NULL
WINDOW school AS (PARTITION BY university, degree)
"""
