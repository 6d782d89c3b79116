"""Reference SQL for the standalone scorecard questions."""

from applytics.plans.analysis_sql import ANALYSIS_SCORECARD

TERM_ENTRIES = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 1"
PCT_INTERNATIONAL = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 2"
SCORE_MEANS = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 3"
AVG_GPA_AMERICAN = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 4"
PCT_ACCEPTED = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 5"
AVG_GPA_ACCEPTED = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 6"
SCHOOL_CS_MASTERS = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 7"
LISTED_CS_PHD = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 8"
LISTED_CS_PHD_STD = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 9"
BAD_GRE_AW = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 10"
BAD_GRE = f"FROM ({ANALYSIS_SCORECARD}) WHERE question_no = 11"
