"""Fragments shared by the ``*_sql`` modules.

Those modules state what the queries beside them return, in DuckDB SQL over views named after the
tables. The jobs never run this SQL; the tests compare the two.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_valid_name(column: str) -> str:
    return f"{column} NOT IN ('', 'None', 'Unknown')"


def percent(part: str, whole: str) -> str:
    return f"floor(10000 * ({part})::DOUBLE / nullif({whole}, 0) + 0.5) / 100"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def parse_short_date(text: str) -> str:
    shape = "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}"
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '%0000'
        THEN try_strptime({text}, '%b %d, %Y')::DATE END"""


def score(text: str) -> str:
    return rf"""CASE WHEN {text} = 'None' THEN -1.0
        WHEN regexp_full_match({trimmed(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN try_cast({trimmed(text)} AS DOUBLE) END"""


N_ACCEPTED = count_where("status = 'Accepted'")
PCT_ACCEPTED = percent(N_ACCEPTED, "count(*)")

POST_COLUMNS = """p_id, program, university, comments, date_added, url, status, term, us_or_international,
    gpa, gre, gre_v, gre_aw, degree, llm_generated_program, llm_generated_university"""

TYPED_RECORDS = f"""(
    SELECT * FROM (
        SELECT id AS p_id, program, university, comments, {parse_short_date("r.date_added")} AS date_added, url, status,
            term, us_international AS us_or_international, {score("r.gpa")} AS gpa, {score("r.gre")} AS gre,
            {score("grev")} AS gre_v, {score("greaw")} AS gre_aw, degree, llm_generated_program,
            llm_generated_university, record_no, batch_id, scraped_at
        FROM raw_records r
    ) WHERE p_id IS NOT NULL AND date_added IS NOT NULL AND gpa + gre + gre_v + gre_aw IS NOT NULL
)"""

FIRST_RECORDS = f"(FROM {TYPED_RECORDS} QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY record_no) = 1)"

LATEST_RECORDS = f"""(
    FROM {TYPED_RECORDS} QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY scraped_at DESC, record_no DESC) = 1
)"""
