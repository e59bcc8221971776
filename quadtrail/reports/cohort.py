"""The cohort report, which compares career presentation attendees with freshmen who did not attend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from quadtrail.domain import COUNT_COLUMNS
from quadtrail.functions.terms import FALL, WINTER, date_to_term, term_start
from quadtrail.functions.times import to_calendar_date, parse_iso_date, parse_timestamp
from quadtrail.operators.columns import (
    nullify_missing_values,
    with_column_evaluated_once,
)
from quadtrail.operators.ranking import first_per_key
from quadtrail.operators.reshape import (
    union_by_name,
    union_with_source_tag,
    sum_by_event_type,
    unpivot_event_types,
)
from quadtrail.reports.timeline import Timeline, count_activities, join_anchors

# Values of `tag`: attended (exactly once, in the by-dose report), attended on several days, never attended.
ATTENDEE = "single"
REPEAT_ATTENDEE = "double"
CONTROL = "no"

# Controls are selected from the term in which presentations began through the end of `LAST_YEAR`.
FIRST_TERM = "202240"
LAST_YEAR = 2025

PLACEMENT_COLUMNS = ("term_code_key", "college_program", "college_major")
_REPORT_KEYS = ("student_id", "college_program", "college_major", "term_code_key")

# Count attendee activity from the presentation date. Controls have no anchor date, so their full history counts.
_ACTIVITY_WINDOW_FILTER = "anchor_day IS NULL OR activity_day >= anchor_day"


def parse_attendance_dates(
    presentations: DataFrame, mixed_dates: bool = False
) -> DataFrame:
    """Parse `presentation_day` and drop attendance rows without a student ID or a valid date.

    Dates are expected in ISO format (`2024-03-05`); `mixed_dates` accepts every supported format.
    """
    df = with_column_evaluated_once(
        nullify_missing_values(presentations),
        "_read",
        (parse_timestamp if mixed_dates else parse_iso_date)("date_text"),
    )
    df = df.withColumn("presentation_day", to_calendar_date("_read")).drop("_read")
    return df.filter("student_id IS NOT NULL AND presentation_day IS NOT NULL")


def get_first_presentations(attendance: DataFrame) -> DataFrame:
    """Return each attendee's first row, ordered by email, term and file order. Rows without an email are ignored."""
    df = attendance.filter("email IS NOT NULL").withColumn(
        "term_code_key", date_to_term("presentation_day")
    )
    df = df.selectExpr(
        "student_id",
        "presentation_day AS anchor_day",
        *PLACEMENT_COLUMNS,
        "email",
        "row_seq",
    )
    return first_per_key(
        df, ["student_id"], ["email", "term_code_key", "row_seq"]
    ).drop("email", "row_seq")


def filter_eligible_freshmen(
    enrollment: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return freshman rows for main winter and fall sessions from `FIRST_TERM` through `last_year`."""
    term_key = col("term_code_key")
    in_window = term_key.rlike(rf"\A\d{{4}}({WINTER}|{FALL})\z") & term_key.between(
        FIRST_TERM, f"{last_year}{FALL}"
    )
    freshmen = enrollment.filter("student_id IS NOT NULL AND college_year = 'Freshman'")
    return freshmen.filter(in_window).select("student_id", *PLACEMENT_COLUMNS)


def get_first_freshman_terms(
    enrollment: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each eligible freshman's earliest term, with their program and major in that term."""
    return first_per_key(
        filter_eligible_freshmen(enrollment, last_year),
        ["student_id"],
        PLACEMENT_COLUMNS,
    )


def get_control_students(
    enrollment: DataFrame, attendees: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the eligible freshmen who are not in `attendees`."""
    return get_first_freshman_terms(enrollment, last_year).join(
        attendees, "student_id", "left_anti"
    )


def assign_cohorts(
    attendance: DataFrame, enrollment: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row per attendee or control student. Only attendees have an anchor date."""
    attendees = get_first_presentations(attendance)
    cohorts = {
        ATTENDEE: attendees,
        CONTROL: get_control_students(enrollment, attendees, last_year),
    }
    return union_with_source_tag(cohorts, "tag").select(
        "student_id", "tag", "anchor_day", *PLACEMENT_COLUMNS
    )


def get_cohort_activity(timeline: Timeline, cohorts: DataFrame) -> DataFrame:
    """Return the timeline rows within each cohort member's activity window."""
    return join_anchors(timeline, cohorts, "student_id", _ACTIVITY_WINDOW_FILTER)


def count_cohort_activities(timeline: Timeline, cohorts: DataFrame) -> DataFrame:
    """Count activities by type for every cohort member, including those with no activity."""
    return count_activities(timeline, cohorts, _ACTIVITY_WINDOW_FILTER)


def build_cohort_wide(timeline: Timeline, cohorts: DataFrame) -> DataFrame:
    """Count activities by type for members with at least one activity and a non-null program and major.

    Means over this report overstate engagement; compute them from `count_cohort_activities` instead.
    """
    valid_members = cohorts.filter(
        "college_program IS NOT NULL AND college_major IS NOT NULL"
    )
    counts = (
        get_cohort_activity(timeline, valid_members)
        .groupBy(*_REPORT_KEYS, "tag")
        .agg(*sum_by_event_type("row_weight"))
    )
    return counts.select(*_REPORT_KEYS, *COUNT_COLUMNS, "tag")


def build_cohort_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide cohort report to one row per student and activity type."""
    return unpivot_event_types(wide_df).select(
        *_REPORT_KEYS, "event_type", "activity_count", "tag"
    )


def build_cohort_wide_by_dose(
    unweighted_timeline: Timeline,
    attendance: DataFrame,
    enrollment: DataFrame,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the corrected report by dose (zero, one or several presentations), including inactive students.

    Activity is counted from an attendee's earliest presentation, with or without an email, and from the
    start of a control's first freshman term. `unweighted_timeline` is the timeline without double counting.
    """
    attendees = attendance.groupBy("student_id").agg(
        when(count_distinct("presentation_day") > 1, REPEAT_ATTENDEE)
        .otherwise(ATTENDEE)
        .alias("tag"),
        count_distinct("presentation_day").alias("presentation_days"),
        F.min("presentation_day").alias("anchor_day"),
    )
    controls = get_control_students(enrollment, attendees, last_year).select(
        "student_id",
        lit(CONTROL).alias("tag"),
        lit(0).alias("presentation_days"),
        term_start("term_code_key").alias("anchor_day"),
    )
    return count_activities(
        unweighted_timeline,
        union_by_name([attendees, controls]),
        "activity_day >= anchor_day",
    )
