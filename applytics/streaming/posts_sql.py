"""SQL equivalents of the post streaming jobs' output after all input has been processed."""

from applytics.plans.analysis_sql import scorecard_of
from applytics.plans.common_sql import LATEST_RECORDS, POST_COLUMNS
from applytics.plans.loading_sql import UPSERT_LATEST_RECORDS

STREAM_RECORD_UPSERT = (
    f"SELECT {POST_COLUMNS}, record_no, scraped_at FROM {LATEST_RECORDS}"
)

STREAM_SCORECARD = (
    f"WITH merged AS MATERIALIZED ({UPSERT_LATEST_RECORDS}) {scorecard_of('merged')}"
)
