"""SQL equivalents of the event streams' final output once all input is processed."""

from applytics.plans.common_sql import TYPED_RECORDS

STREAM_SCORE_ALERTS = f"""
SELECT p_id AS id, score, record_no, scraped_at, value
FROM (UNPIVOT {TYPED_RECORDS} ON gre, gre_aw INTO NAME score VALUE value)
WHERE value > if(score = 'gre', 340, 6)
QUALIFY row_number() OVER (PARTITION BY p_id, score ORDER BY record_no) = 1
"""

STREAM_STATUS_CHANGES = """
WITH fresh AS (
    FROM (SELECT DISTINCT record_no, id, status, scraped_at FROM raw_records)
    WHERE id IS NOT NULL AND status IS NOT NULL
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY id ORDER BY record_no)
)
SELECT record_no, id,
    coalesce(lag(fresh.status) OVER (PARTITION BY id ORDER BY record_no), applicants.status) AS old_status,
    fresh.status AS new_status, scraped_at
FROM fresh LEFT JOIN applicants ON id = p_id
QUALIFY old_status != new_status
"""

STREAM_DAILY_INTAKE = """
SELECT scraped_at::DATE AS scrape_day, status,
    count(*) FILTER (is_late IS NOT TRUE) AS n_on_time, count(*) FILTER (is_late) AS n_late
FROM (
    SELECT *, scraped_at + INTERVAL 24 HOUR < max(scraped_at) OVER earlier_batches AS is_late
    FROM (SELECT DISTINCT record_no, batch_id, scraped_at, status FROM raw_records)
    WINDOW earlier_batches AS (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY 1, 2
"""
