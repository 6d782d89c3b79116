"""Reference SQL for the dump-and-restore round trip."""

from applytics.schemas import SCORES

DUMP_AND_RESTORE_TABLE = f"""
SELECT * REPLACE ({", ".join(f"coalesce({score}, -1) AS {score}" for score in SCORES)}),
    row_number() OVER (ORDER BY p_id DESC) AS item_no
FROM applicants WHERE year(date_added) BETWEEN 1 AND 9999
"""
