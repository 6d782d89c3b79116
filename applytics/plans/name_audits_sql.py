"""Reference SQL for the name audits that do not use fuzzy matching."""

from applytics.plans.names_sql import NAME_TABLES

MINE_FIX_RULES = f"""{NAME_TABLES}, votes AS (
    SELECT kind || '_fix' AS kind, name AS pattern, renamed AS replacement, count(*) AS n_votes
    FROM typed
    ANTI JOIN names USING (kind, name)
    SEMI JOIN (SELECT kind, name AS renamed FROM names) USING (kind, renamed)
    GROUP BY ALL
)
SELECT *, (sum(n_votes) OVER (PARTITION BY kind, pattern))::BIGINT AS n_all
FROM votes ANTI JOIN name_rules USING (kind, pattern)
QUALIFY n_votes >= 3 AND 5 * n_votes >= 4 * n_all
"""
