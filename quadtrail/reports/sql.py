"""DuckDB reference queries for the timeline and its reports."""

from quadtrail.domain import CLASS_YEARS, COUNT_COLUMNS, EVENT_TYPES
from quadtrail.sources.sql import (
    ANSWERS_SQL,
    DATED_ATTENDANCE_SQL,
    DATED_REFERRALS_SQL,
    DELIVERED_ACTIVITIES_SQL,
    to_half_term,
    pivot_by_event_type,
    null_if_missing,
    with_ctes,
    to_term,
    parse_timestamp,
    select_with_missing_as_null,
)

UNPIVOT_TYPES_EXPR = f"unnest({list(EVENT_TYPES)}) AS event_type, unnest([{', '.join(COUNT_COLUMNS)}]) AS activity_count"

_TYPE_YEAR_PAIRS = [
    (event_type, year) for event_type in EVENT_TYPES for year in CLASS_YEARS
]
_TYPE_YEAR_COLUMN_LIST = ", ".join(
    f"{event_type}_{year}".lower() for event_type, year in _TYPE_YEAR_PAIRS
)

TYPE_YEAR_SUMS_EXPR = ", ".join(
    f"sum(IF(event_type = '{event_type}' AND college_year = '{year}', activity_count, 0))::BIGINT "
    f"AS {event_type.lower()}_{year.lower()}"
    for event_type, year in _TYPE_YEAR_PAIRS
)
TYPE_TOTALS_EXPR = ", ".join(
    f"sum(IF(event_type = '{event_type}', activity_count, 0))::BIGINT AS total_{event_type.lower()}"
    for event_type in EVENT_TYPES
)

SUCCESS_FLAG_EXPR = """CASE
    WHEN outcome IN ('Employed Full-Time', 'Employed Part-Time', 'Employed (Unknown Hours Worked)',
        'Pursuing Continuing Education', 'Serving in the Military', 'Volunteer or Service Program') THEN '1'
    WHEN outcome IN ('Seeking Employment', 'Not Seeking Employment') THEN '0' END"""

TERM_START_EXPR = (
    "(left(term_code_key, 4) || IF(term_code_key LIKE '%10', '-01-01', '-09-01'))::DATE"
)

STACK_ACTIVITIES_SQL = f"""
    SELECT event_type, {null_if_missing("student_id")} AS student_id, {null_if_missing("email")} AS email,
           {null_if_missing("events_name")} AS events_name, {parse_timestamp("date_text")} AS activity_time,
           {to_term("activity_time")} AS term, exported_on
    FROM ({DELIVERED_ACTIVITIES_SQL})"""

CLEAN_ENROLLMENT_SQL = f"""
    SELECT DISTINCT *, left(term_code_key, 4) AS term_year,
           CASE right(term_code_key, 2) WHEN '35' THEN '40' WHEN '25' THEN '30' WHEN '5' THEN '10'
                ELSE right(term_code_key, 2) END AS term_code
    FROM ({select_with_missing_as_null("enrollment")})
    WHERE college_year IN {CLASS_YEARS} AND term_code IN ('10', '30', '40')"""

STUDENT_TERMS_SQL = with_ctes(
    r"""
    SELECT student_id, term_year || term_code AS term, * EXCLUDE (student_id, term_year, term_code)
    FROM clean WHERE student_id IS NOT NULL AND regexp_full_match(term_year, '\d{4}')
    QUALIFY row_number() OVER (PARTITION BY student_id, term ORDER BY term_code_key = term DESC, term_code_key,
        college_year, college_program, college_major, first_name, last_name, gender, honors_college, gpa,
        athlete_status, urm_status, fg) = 1""",
    clean=CLEAN_ENROLLMENT_SQL,
)

TIMED_TIMELINE_SQL = with_ctes(
    """
    SELECT clean.*, email, activity_time, event_type, events_name
    FROM stacked JOIN clean ON stacked.student_id = clean.student_id
     AND term_year = strftime(activity_time, '%Y') AND term_code = right(term, 2)""",
    stacked=STACK_ACTIVITIES_SQL,
    clean=CLEAN_ENROLLMENT_SQL,
)

ENGAGEMENT_TIMELINE_SQL = with_ctes(
    """
    SELECT * EXCLUDE (activity_time, event_type, events_name), strftime(activity_time, '%Y%m%d') AS day_key,
           event_type, events_name, month(activity_time)::INT AS activity_month
    FROM timeline""",
    timeline=TIMED_TIMELINE_SQL,
)

TIMELINE_ONE_ENROLLMENT_SQL = with_ctes(
    """
    SELECT student_id, email, term, activity_time, event_type, events_name, college_year, college_program,
           college_major
    FROM stacked JOIN terms USING (student_id, term)""",
    stacked=STACK_ACTIVITIES_SQL,
    terms=STUDENT_TERMS_SQL,
)

REFERRAL_ANCHORS_SQL = f"""
    SELECT email, arg_max(referral_day, date_text) FILTER (referral_day IS NOT NULL) AS anchor_day,
           {to_half_term("anchor_day")} AS half_term
    FROM ({DATED_REFERRALS_SQL}) WHERE completed = 'true' GROUP BY email"""

REFERRAL_TIMELINE_SQL = with_ctes(
    """
    SELECT DISTINCT email, half_term, strftime(anchor_day, '%Y%m%d') AS appointment_day, event_type,
           strftime(activity_time, '%Y%m%d') AS engagement_day
    FROM anchors JOIN timeline USING (email) WHERE activity_time::DATE > anchor_day""",
    anchors=REFERRAL_ANCHORS_SQL,
    timeline=TIMED_TIMELINE_SQL,
)

REFERRAL_WIDE_SQL = with_ctes(
    "SELECT * FROM (SELECT email FROM anchors) LEFT JOIN counts USING (email)",
    anchors=REFERRAL_ANCHORS_SQL,
    counts=f"SELECT email, half_term, {pivot_by_event_type('count(*)')} FROM ({REFERRAL_TIMELINE_SQL}) GROUP BY ALL",
)

REFERRAL_LONG_SQL = (
    f"SELECT email, half_term, {UNPIVOT_TYPES_EXPR} FROM ({REFERRAL_WIDE_SQL})"
)

LATEST_ANCHORS_SQL = f"""
    SELECT lower(trim(email, ' ')) AS email, max(referral_day) AS anchor_day, {to_term("anchor_day")} AS term
    FROM ({DATED_REFERRALS_SQL})
    WHERE completed = 'true' AND referral_day IS NOT NULL AND trim(email, ' ') != '' GROUP BY 1"""

NORMALIZED_EMAIL_DAYS_SQL = f"""
    SELECT DISTINCT lower(trim(email, ' ')) AS email, event_type, activity_time::DATE AS activity_day
    FROM ({TIMED_TIMELINE_SQL})"""

REFERRAL_WIDE_LATEST_SQL = with_ctes(
    f"""
    SELECT anchors.*, {pivot_by_event_type("count(*)")}
    FROM anchors LEFT JOIN active ON anchors.email = active.email AND activity_day > anchor_day GROUP BY ALL""",
    anchors=LATEST_ANCHORS_SQL,
    active=NORMALIZED_EMAIL_DAYS_SQL,
)

FIRST_PRESENTATIONS_SQL = f"""
    SELECT student_id, presentation_day AS anchor_day, {to_term("presentation_day")} AS term_code_key,
           college_program, college_major
    FROM ({DATED_ATTENDANCE_SQL}) WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY email, term_code_key, row_seq) = 1"""

ELIGIBLE_FRESHMEN_SQL = f"""
    SELECT student_id, term_code_key, college_program, college_major FROM ({CLEAN_ENROLLMENT_SQL})
    WHERE student_id IS NOT NULL AND college_year = 'Freshman'
      AND term_code_key IN ('202240', '202310', '202340', '202410', '202440', '202510', '202540')"""

FIRST_FRESHMAN_TERMS_SQL = f"""
    SELECT * FROM ({ELIGIBLE_FRESHMEN_SQL})
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY term_code_key, college_program, college_major) = 1"""

CONTROL_STUDENTS_SQL = with_ctes(
    "SELECT * FROM freshmen WHERE student_id NOT IN (SELECT student_id FROM attendees)",
    freshmen=FIRST_FRESHMAN_TERMS_SQL,
    attendees=FIRST_PRESENTATIONS_SQL,
)

COHORT_ASSIGNMENT_SQL = with_ctes(
    """
    SELECT student_id, 'single' AS tag, * EXCLUDE (student_id) FROM attendees
    UNION ALL BY NAME SELECT *, 'no' AS tag FROM controls""",
    attendees=FIRST_PRESENTATIONS_SQL,
    controls=CONTROL_STUDENTS_SQL,
)

COHORT_COUNTS_SQL = with_ctes(
    f"""
    SELECT cohorts.*, {pivot_by_event_type("count(*)")}
    FROM cohorts LEFT JOIN timeline
      ON cohorts.student_id = timeline.student_id AND (tag = 'no' OR activity_time >= anchor_day)
    GROUP BY ALL""",
    cohorts=COHORT_ASSIGNMENT_SQL,
    timeline=TIMED_TIMELINE_SQL,
)

COHORT_WIDE_SQL = f"""
    SELECT student_id, college_program, college_major, term_code_key, {", ".join(COUNT_COLUMNS)}, tag
    FROM ({COHORT_COUNTS_SQL})
    WHERE college_program IS NOT NULL AND college_major IS NOT NULL AND {" + ".join(COUNT_COLUMNS)} > 0"""

COHORT_LONG_SQL = f"""
    SELECT student_id, college_program, college_major, term_code_key, {UNPIVOT_TYPES_EXPR}, tag
    FROM ({COHORT_WIDE_SQL})"""

COHORT_WIDE_BY_DOSE_SQL = with_ctes(
    f"""
    SELECT members.*, {pivot_by_event_type("count(*)")}
    FROM (FROM attendees UNION ALL FROM controls) AS members
    LEFT JOIN enrolled ON members.student_id = enrolled.student_id AND activity_time >= anchor_day GROUP BY ALL""",
    enrolled=TIMELINE_ONE_ENROLLMENT_SQL,
    attendees=f"""
        SELECT student_id, IF(count(DISTINCT presentation_day) = 1, 'single', 'double') AS tag,
               count(DISTINCT presentation_day) AS presentation_days, min(presentation_day) AS anchor_day
        FROM ({DATED_ATTENDANCE_SQL}) GROUP BY 1""",
    controls=f"""
        SELECT student_id, 'no', 0, {TERM_START_EXPR}
        FROM ({CONTROL_STUDENTS_SQL}) ANTI JOIN attendees USING (student_id)""",
)

REPAIRED_ANSWERS_SQL = f"""
    SELECT * EXCLUDE (response_time)
             REPLACE (IF(internships = '0' AND internship_emp IS NOT NULL, '1', internships) AS internships)
    FROM ({ANSWERS_SQL})"""

FILLED_ANSWERS_SQL = with_ctes(
    "SELECT coalesce(COLUMNS(* EXCLUDE (row_seq)), '0'), row_seq FROM usable",
    usable=f"""
        SELECT student_id, outcome, internships, gender, honors_college, gpa, athlete_status, urm_status,
               survey_year, college_program, college_major, row_seq
        FROM ({REPAIRED_ANSWERS_SQL}) WHERE college_level = 'Undergraduate' AND outcome IS NOT NULL""",
)

FIRST_ANSWERS_SQL = f"""
    SELECT * FROM ({FILLED_ANSWERS_SQL}) QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY row_seq) = 1"""

OUTCOME_ROSTER_SQL = f"""
    SELECT student_id, {SUCCESS_FLAG_EXPR} AS outcome, outcome AS outcome_desc, * EXCLUDE (student_id, outcome, row_seq)
    FROM ({FIRST_ANSWERS_SQL})"""

ACTIVITY_BEFORE_ANSWERS_SQL = with_ctes(
    """
    SELECT student_id, fg, event_type, college_year, activity_time::DATE AS activity_day, count(*) AS pairs
    FROM timeline JOIN answers USING (student_id) WHERE activity_time::DATE < response_time GROUP BY ALL""",
    timeline=TIMED_TIMELINE_SQL,
    answers=ANSWERS_SQL,
)

PRE_SURVEY_COUNTS_SQL = f"""
    SELECT student_id, fg, event_type, college_year, sum(pairs)::BIGINT AS activity_count
    FROM ({ACTIVITY_BEFORE_ANSWERS_SQL}) GROUP BY ALL"""

OUTCOME_WIDE_SQL = with_ctes(
    f"""
    SELECT roster.*, IF(counts.student_id IS NULL, '0', fg) AS fg, {TYPE_YEAR_SUMS_EXPR}, {TYPE_TOTALS_EXPR}
    FROM roster LEFT JOIN counts ON roster.student_id = counts.student_id GROUP BY ALL""",
    roster=OUTCOME_ROSTER_SQL,
    counts=f"""
        SELECT * FROM ({PRE_SURVEY_COUNTS_SQL})
        QUALIFY rank() OVER (PARTITION BY student_id ORDER BY coalesce(fg, 'nan')) = 1""",
)

OUTCOME_LONG_SQL = f"""
    SELECT * EXCLUDE ({_TYPE_YEAR_COLUMN_LIST}), unnest({[event_type for event_type, _ in _TYPE_YEAR_PAIRS]}) AS event_type,
           unnest({[year for _, year in _TYPE_YEAR_PAIRS]}) AS college_year, unnest([{_TYPE_YEAR_COLUMN_LIST}]) AS activity_count
    FROM ({OUTCOME_WIDE_SQL})"""

OUTCOME_COUNTS_ONCE_SQL = with_ctes(
    f"""
    SELECT latest.*, {pivot_by_event_type("count(*)")}
    FROM latest LEFT JOIN enrolled ON latest.student_id = enrolled.student_id AND activity_time < response_time
    GROUP BY ALL""",
    enrolled=TIMELINE_ONE_ENROLLMENT_SQL,
    latest=f"""
        SELECT student_id, response_time, {SUCCESS_FLAG_EXPR} AS outcome, outcome AS outcome_desc,
               count(*) OVER (PARTITION BY student_id) AS responses
        FROM ({ANSWERS_SQL}) AS answers
        WHERE college_level = 'Undergraduate' AND student_id IS NOT NULL AND answers.outcome IS NOT NULL
          AND response_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY response_time DESC, row_seq DESC) = 1""",
)
