"""Reference SQL for the pull queries that do not require page parsing."""

HIGH_WATER_MARK = """
SELECT max(p_id) AS max_id, first(date_added ORDER BY p_id DESC) AS date_added, count(*) AS n_rows FROM applicants
"""
