"""Table schemas and the sentinel values that represent missing data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MISSING_TEXT = "None"
MISSING_SCORE = -1.0
UNKNOWN_UNIVERSITY = "Unknown"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_SCHEMA = _build_schema(
    id=_LONG,
    program=_TEXT,
    university=_TEXT,
    comments=_TEXT,
    date_added=_TEXT,
    url=_TEXT,
    status=_TEXT,
    status_date=_TEXT,
    accepted=_TEXT,
    rejected=_TEXT,
    term=_TEXT,
    us_international=_TEXT,
    degree=_TEXT,
    gpa=_TEXT,
    gre=_TEXT,
    grev=_TEXT,
    greaw=_TEXT,
    llm_generated_program=_TEXT,
    llm_generated_university=_TEXT,
)

APPLICANTS_SCHEMA = _build_schema(
    p_id=_LONG,
    program=_TEXT,
    university=_TEXT,
    comments=_TEXT,
    date_added=DateType(),
    url=_TEXT,
    status=_TEXT,
    term=_TEXT,
    us_or_international=_TEXT,
    gpa=_DOUBLE,
    gre=_DOUBLE,
    gre_v=_DOUBLE,
    gre_aw=_DOUBLE,
    degree=_TEXT,
    llm_generated_program=_TEXT,
    llm_generated_university=_TEXT,
)

TABLE_SCHEMAS = {
    "applicants": APPLICANTS_SCHEMA,
    "raw_records": StructType(
        [
            *_build_schema(record_no=_LONG, batch_id=_LONG, scraped_at=_TIME),
            *RECORD_SCHEMA,
        ]
    ),
    "page_archive": _build_schema(page=_LONG, html=_TEXT),
    "pull_pages": _build_schema(
        fetch_id=_LONG,
        pull_id=_LONG,
        page=_LONG,
        fetched_at=_TIME,
        http_status=IntegerType(),
        html=_TEXT,
    ),
    "record_files": _build_schema(file_id=_LONG, received_at=_TIME, payload=_TEXT),
    "model_replies": _build_schema(reply_id=_LONG, program_text=_TEXT, reply=_TEXT),
    "name_labels": _build_schema(
        label_id=_LONG,
        program_text=_TEXT,
        true_program=_TEXT,
        true_university=_TEXT,
        held_out=BooleanType(),
    ),
    "canon_lines": _build_schema(line_id=_LONG, kind=_TEXT, line=_TEXT),
    "name_rules": _build_schema(
        rule_id=_LONG, kind=_TEXT, pattern=_TEXT, replacement=_TEXT
    ),
    "watch_lists": _build_schema(watch_id=_LONG, list_name=_TEXT, fragment=_TEXT),
}

# Record field -> JSON key, for keys that are not valid identifiers.
JSON_KEYS = {
    "us_international": "US/International",
    "llm_generated_program": "llm-generated-program",
    "llm_generated_university": "llm-generated-university",
}

# Record score field -> table score column.
SCORE_COLUMNS = {"gpa": "gpa", "gre": "gre", "grev": "gre_v", "greaw": "gre_aw"}
SCORES = tuple(SCORE_COLUMNS.values())

# Name kind (also the raw name column) -> standardized name column.
STANDARD_COLUMNS = {
    "program": "llm_generated_program",
    "university": "llm_generated_university",
}
NAME_KINDS = tuple(STANDARD_COLUMNS)
