"""Reference SQL for the raw record validation, repair and history queries."""

from applytics.plans.common_sql import score, parse_short_date
from applytics.schemas import RECORD_SCHEMA, SCORE_COLUMNS

_PARSED_FIELDS = {
    "id": "id",
    "date_added": parse_short_date("date_added"),
    **{field: score(field) for field in SCORE_COLUMNS},
}

RECORD_REJECTS = "\nUNION ".join(
    f"""SELECT record_no, '{field}' AS field, batch_id, id, if({field} IS NULL, 'missing', 'malformed') AS reason,
        {field}::VARCHAR AS raw_value
    FROM raw_records WHERE ({parse_expr}) IS NULL"""
    for field, parse_expr in _PARSED_FIELDS.items()
)

KEY_CONFLICTS = f"""
FROM (
    SELECT id, id IN (SELECT p_id FROM applicants) AS is_stored, count(*) AS n_rows,
        count(DISTINCT record_no) AS n_deliveries, count(DISTINCT batch_id) AS n_batches,
        count(DISTINCT [{", ".join(RECORD_SCHEMA.names[1:])}]) AS n_versions,
        min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM raw_records WHERE id IS NOT NULL GROUP BY id
) WHERE is_stored OR n_rows > 1
"""

STATUS_HISTORY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at, record_no) AS place,
        row_number() OVER (PARTITION BY id, status ORDER BY scraped_at, record_no) AS place_in_status
    FROM (SELECT DISTINCT id, status, scraped_at, record_no FROM raw_records)
    WHERE id IS NOT NULL AND status IS NOT NULL
), runs AS (
    SELECT id, status, min(place) AS place, count(*) AS n_records, min(scraped_at) AS valid_from
    FROM numbered GROUP BY id, status, numbered.place - place_in_status
)
SELECT id, (row_number() OVER history)::INT AS version_no, status, n_records, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM runs WINDOW history AS (PARTITION BY id ORDER BY place)
"""

REPAIR_DECISION_DATES = f"""
WITH dated AS (
    SELECT DISTINCT record_no, id, accepted AS old_accepted, rejected AS old_rejected,
        if(status = 'Accepted', status_date, 'None') AS new_accepted,
        if(status = 'Rejected', status_date, 'None') AS new_rejected,
        {parse_short_date("date_added")} AS added_on,
        {parse_short_date("printf('%s, %04d', status_date, year(added_on))")} AS same_year,
        {parse_short_date("printf('%s, %04d', status_date, year(added_on) - 1)")} AS year_before
    FROM raw_records
)
SELECT record_no, id, new_accepted AS accepted, new_rejected AS rejected,
    old_accepted IS DISTINCT FROM new_accepted OR old_rejected IS DISTINCT FROM new_rejected AS was_repaired,
    if(same_year <= added_on, same_year, year_before) AS decided_on, (added_on - decided_on)::INT AS lag_days
FROM dated
"""
