"""DuckDB reference queries for the intermediate tables. Those that reports depend on are in `sql`."""

from quadtrail.domain import CLASS_YEARS
from quadtrail.reports.sql import (
    COHORT_ASSIGNMENT_SQL,
    UNPIVOT_TYPES_EXPR,
    OUTCOME_LONG_SQL,
    OUTCOME_ROSTER_SQL,
    TYPE_YEAR_SUMS_EXPR,
    PRE_SURVEY_COUNTS_SQL,
    REFERRAL_ANCHORS_SQL,
    STACK_ACTIVITIES_SQL,
    SUCCESS_FLAG_EXPR,
    TIMED_TIMELINE_SQL,
    TYPE_TOTALS_EXPR,
)
from quadtrail.sources.sql import (
    ANSWERS_SQL,
    DATED_REFERRALS_SQL,
    DELIVERED_ACTIVITIES_SQL,
    to_half_term,
    pivot_by_event_type,
    with_ctes,
    parse_timestamp,
    select_with_missing_as_null,
)

TAGGED_ACTIVITIES_SQL = (
    f"SELECT event_type, student_id, email, date_text FROM ({DELIVERED_ACTIVITIES_SQL})"
)

ACTIVITY_TIMES_SQL = f"""
    SELECT event_type, date_text, {parse_timestamp("date_text")} AS activity_time FROM ({DELIVERED_ACTIVITIES_SQL})"""

ACTIVITY_FACTS_SQL = f"SELECT event_type, student_id, email, events_name, activity_time FROM ({STACK_ACTIVITIES_SQL})"

ATTRIBUTABLE_ACTIVITIES_SQL = f"""
    SELECT * FROM ({STACK_ACTIVITIES_SQL}) WHERE student_id IS NOT NULL AND activity_time IS NOT NULL"""

ACTIVITIES_PER_DAY_SQL = f"""
    SELECT strftime(activity_time, '%Y%m%d') AS day_key, event_type, count(*) AS activities
    FROM ({STACK_ACTIVITIES_SQL}) GROUP BY ALL"""

ACTIVITIES_PER_MONTH_SQL = f"""
    SELECT year(activity_time)::INT AS activity_year, month(activity_time)::INT AS activity_month, event_type,
           count(*) AS activities
    FROM ({STACK_ACTIVITIES_SQL}) GROUP BY ALL"""

ACTIVITIES_PER_TERM_SQL = f"SELECT term, event_type, count(*) AS activities FROM ({STACK_ACTIVITIES_SQL}) GROUP BY ALL"

DISTINCT_SNAPSHOTS_SQL = (
    f"SELECT DISTINCT * FROM ({select_with_missing_as_null('enrollment')})"
)

UNDERGRADUATE_SNAPSHOTS_SQL = f"SELECT * FROM ({select_with_missing_as_null('enrollment')}) WHERE college_year IN {CLASS_YEARS}"

TERM_KEY_PARTS_SQL = f"""
    SELECT term_code_key, left(term_code_key, 4) AS term_year, right(term_code_key, 2) AS term_code,
           count(*) AS enrollment_rows
    FROM ({select_with_missing_as_null("enrollment")}) GROUP BY ALL"""

MAIN_TERM_CODES_SQL = f"""
    SELECT * REPLACE (CASE term_code WHEN '5' THEN '10' WHEN '25' THEN '30' WHEN '35' THEN '40'
                      ELSE term_code END AS term_code)
    FROM ({TERM_KEY_PARTS_SQL})"""

ACTIVE_DAYS_BY_EMAIL_SQL = f"""
    SELECT DISTINCT email, event_type, activity_time::DATE AS activity_day FROM ({TIMED_TIMELINE_SQL})"""

STUDENT_TOTALS_SQL = f"SELECT student_id, {pivot_by_event_type('count(*)')} FROM ({TIMED_TIMELINE_SQL}) GROUP BY ALL"

STUDENT_TOTALS_LONG_SQL = (
    f"SELECT student_id, {UNPIVOT_TYPES_EXPR} FROM ({STUDENT_TOTALS_SQL})"
)

REFERRAL_HALF_TERMS_SQL = f"SELECT *, {to_half_term('referral_day')} AS half_term FROM ({DATED_REFERRALS_SQL})"

WANTED_REFERRAL_COLUMNS_SQL = (
    f"SELECT email, half_term FROM ({REFERRAL_HALF_TERMS_SQL})"
)

COMPLETED_REFERRALS_SQL = (
    f"SELECT * FROM ({DATED_REFERRALS_SQL}) WHERE completed = 'true'"
)

ACTIVITY_AFTER_REFERRAL_SQL = with_ctes(
    """
    SELECT email, anchor_day, event_type, activity_time::DATE AS activity_day, count(*) AS activities
    FROM anchors JOIN timeline USING (email) WHERE activity_day > anchor_day GROUP BY ALL""",
    anchors=REFERRAL_ANCHORS_SQL,
    timeline=TIMED_TIMELINE_SQL,
)

COHORT_TIMELINE_SQL = with_ctes(
    """
    SELECT student_id, tag, anchor_day, event_type, activity_time::DATE AS activity_day, count(*) AS activities
    FROM cohorts JOIN timeline USING (student_id) WHERE tag = 'no' OR activity_day >= anchor_day GROUP BY ALL""",
    cohorts=COHORT_ASSIGNMENT_SQL,
    timeline=TIMED_TIMELINE_SQL,
)

ATTENDEE_TIMELINE_SQL = (
    f"SELECT * EXCLUDE (tag) FROM ({COHORT_TIMELINE_SQL}) WHERE tag = 'single'"
)

CONTROL_TIMELINE_SQL = (
    f"SELECT * EXCLUDE (tag, anchor_day) FROM ({COHORT_TIMELINE_SQL}) WHERE tag = 'no'"
)

RESPONSE_TIMES_SQL = f"""
    SELECT row_seq, student_id, date_text, response_time FROM ({ANSWERS_SQL})
    WHERE student_id IS NOT NULL AND response_time IS NOT NULL"""

ANSWER_FLAGS_SQL = f"""
    SELECT row_seq, student_id, {SUCCESS_FLAG_EXPR} AS outcome, outcome AS outcome_desc FROM ({ANSWERS_SQL})"""

ANSWERS_BESIDE_ROSTER_SQL = with_ctes(
    """
    SELECT student_id, row_seq, answers.outcome AS outcome_given, answers.survey_year AS survey_year_given,
           outcome_desc AS outcome_kept, roster.survey_year AS survey_year_kept
    FROM answers JOIN roster USING (student_id)""",
    answers=ANSWERS_SQL,
    roster=OUTCOME_ROSTER_SQL,
)

NUMERIC_ROSTER_SQL = f"""
    SELECT student_id, outcome::INT AS outcome, try_cast(replace(internships, ',', '.') AS DOUBLE) AS internships,
           try_cast(replace(gpa, ',', '.') AS DOUBLE) AS gpa
    FROM ({OUTCOME_ROSTER_SQL})"""

COUNTS_BY_TYPE_AND_YEAR_SQL = f"SELECT student_id, fg, {TYPE_YEAR_SUMS_EXPR} FROM ({PRE_SURVEY_COUNTS_SQL}) GROUP BY ALL"

TOTALS_BY_TYPE_SQL = f"SELECT student_id, fg, {TYPE_TOTALS_EXPR} FROM ({PRE_SURVEY_COUNTS_SQL}) GROUP BY ALL"

LABELLED_OUTCOME_COUNTS_SQL = f"""
    SELECT * EXCLUDE (event_type, college_year, activity_count), event_type || ' ' || college_year AS label,
           activity_count
    FROM ({OUTCOME_LONG_SQL})"""

OUTCOME_LABEL_TOTALS_SQL = f"""
    SELECT event_type || ' ' || college_year AS label, sum(activity_count)::BIGINT AS activities, event_type,
           college_year
    FROM ({OUTCOME_LONG_SQL}) GROUP BY ALL"""
