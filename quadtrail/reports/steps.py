"""Intermediate tables between the exports and the reports, for tracing the lineage of a metric.

Each function runs the report pipeline up to one step and returns that step's output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quadtrail.campus import Campus
from quadtrail.functions.terms import HALF_YEAR_CALENDAR, date_to_term
from quadtrail.functions.times import to_date_key, to_calendar_date
from quadtrail.operators.columns import nullify_missing_values, select_existing_columns
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import sum_by_event_type, unpivot_event_types
from quadtrail.reports import cohort, outcome, referral
from quadtrail.reports.activities import filter_attributable, with_activity_time
from quadtrail.reports.enrollment import filter_undergraduates, with_term_parts
from quadtrail.reports.timeline import in_reading_order

# Activities


def delivered_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five raw exports, keeping all of their columns."""
    return Campus(spark, data_dir).delivered


def tagged_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns common to all exports, tagged with each row's event type."""
    return delivered_activities(spark, data_dir).select(
        "event_type", "student_id", "email", "date_text"
    )


def activity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's raw date string and parsed timestamp."""
    return with_activity_time(tagged_activities(spark, data_dir)).select(
        "event_type", "date_text", "activity_time"
    )


def activity_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five activity columns used to build the timeline."""
    return Campus(spark, data_dir).activities.drop("term", "exported_on")


def attributable_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities with both a student ID and a timestamp, regardless of enrollment."""
    return filter_attributable(Campus(spark, data_dir).activities)


def activities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw activities by `yyyyMMdd` date key and event type, grouping undated rows under null."""
    return _count_activities_by_period(
        Campus(spark, data_dir), to_date_key("activity_time").alias("day_key")
    )


def activities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw activities by year, month and event type, grouping undated rows under null."""
    year = F.year("activity_time")
    month = F.month("activity_time")
    return _count_activities_by_period(
        Campus(spark, data_dir),
        year.alias("activity_year"),
        month.alias("activity_month"),
    )


def activities_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw activities by academic term and event type, grouping undated rows under null."""
    return _count_activities_by_period(Campus(spark, data_dir), "term")


def _count_activities_by_period(campus: Campus, *period_cols) -> DataFrame:
    return campus.activities.groupBy(*period_cols, "event_type").agg(
        count("*").alias("activities")
    )


# Enrollment


def distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enrollment snapshots after normalizing missing values to null."""
    return _load_enrollment_snapshots(spark, data_dir).distinct()


def undergraduate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment snapshots for the four undergraduate years, including duplicates."""
    return nullify_missing_values(
        filter_undergraduates(Campus(spark, data_dir).table("enrollment"))
    )


def term_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, session code and enrollment row count for each term key."""
    return _count_by_term_key(
        with_term_parts(_load_enrollment_snapshots(spark, data_dir), session_codes={})
    )


def main_term_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term key's code and row count after mapping sessions to their main term."""
    return _count_by_term_key(
        with_term_parts(_load_enrollment_snapshots(spark, data_dir))
    )


def _load_enrollment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_missing_values(Campus(spark, data_dir).table("enrollment"))


def _count_by_term_key(enrollment_df: DataFrame) -> DataFrame:
    return enrollment_df.groupBy("term_code_key", "term_year", "term_code").agg(
        count("*").alias("enrollment_rows")
    )


# Timeline


def timed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities joined to their term's enrollment, before timestamps are truncated to dates."""
    return Campus(spark, data_dir).timeline


def ordered_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline sorted by student, then by full activity timestamp."""
    return in_reading_order(Campus(spark, data_dir).timeline)


def active_days_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates with timeline activity for each email and event type."""
    timeline_df = Campus(spark, data_dir).weighted_timeline().joined()
    return timeline_df.select(
        "email", "event_type", to_calendar_date("activity_time").alias("activity_day")
    ).distinct()


def student_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeline rows per student in wide format, with one column per event type."""
    return (
        Campus(spark, data_dir)
        .weighted_timeline()
        .joined()
        .groupBy("student_id")
        .agg(*sum_by_event_type("row_weight"))
    )


def student_totals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeline rows per student in long format, with one row per event type."""
    return unpivot_event_types(student_totals(spark, data_dir))


def _count_daily_activities(activity_df: DataFrame, *group_keys: str) -> DataFrame:
    grouped = activity_df.groupBy(
        *group_keys, "anchor_day", "event_type", "activity_day"
    )
    return grouped.agg(F.sum("row_weight").alias("activities"))


# Referral report


def dated_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrals with their parsed dates."""
    return referral.dated_referrals(Campus(spark, data_dir).table("referrals"))


def referral_half_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrals with their half-year terms."""
    return dated_referrals(spark, data_dir).withColumn(
        "half_term", date_to_term("referral_day", HALF_YEAR_CALENDAR)
    )


def wanted_referral_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = referral.TIMELINE_COLUMNS,
) -> DataFrame:
    """Select the requested columns that exist in the referral data."""
    return select_existing_columns(referral_half_terms(spark, data_dir), columns)


def completed_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed referrals."""
    return referral.completed_referrals(Campus(spark, data_dir).table("referrals"))


def referral_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor appointment from which each email's activity is counted."""
    return referral.referral_anchors(Campus(spark, data_dir).table("referrals"))


def activity_after_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeline rows by referred email, day and event type, strictly after the anchor appointment."""
    timeline = Campus(spark, data_dir).weighted_timeline()
    return _count_daily_activities(
        referral.activity_after(timeline, referral_anchors(spark, data_dir)), "email"
    )


# Cohort report


def dated_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance rows with a student ID and a parseable date."""
    return Campus(spark, data_dir).attendance


def first_presentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendee's first presentation, from which their activity is counted."""
    return cohort.get_first_presentations(Campus(spark, data_dir).attendance)


def eligible_freshmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshman enrollment rows for the terms eligible for the control group."""
    return cohort.filter_eligible_freshmen(Campus(spark, data_dir).enrollment)


def first_freshman_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible freshman's earliest term."""
    return cohort.get_first_freshman_terms(Campus(spark, data_dir).enrollment)


def control_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible freshmen who did not attend a presentation."""
    return cohort.get_control_students(
        Campus(spark, data_dir).enrollment, first_presentations(spark, data_dir)
    )


def attendee_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendees' timeline rows by day and event type, on or after their presentation date."""
    campus = Campus(spark, data_dir)
    return _count_daily_cohort_activities(
        campus, campus.cohorts.filter(col("tag") == cohort.ATTENDEE)
    ).drop("tag")


def control_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count control students' timeline rows by day and event type, over their full history."""
    campus = Campus(spark, data_dir)
    return _count_daily_cohort_activities(
        campus, campus.cohorts.filter(col("tag") == cohort.CONTROL)
    ).drop("tag", "anchor_day")


def cohort_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort report's activity counts for both cohorts, by day and event type."""
    campus = Campus(spark, data_dir)
    return _count_daily_cohort_activities(campus, campus.cohorts)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts for every cohort member, before inactive and unplaced members are filtered out."""
    campus = Campus(spark, data_dir)
    return cohort.count_cohort_activities(campus.weighted_timeline(), campus.cohorts)


def _count_daily_cohort_activities(campus: Campus, members_df: DataFrame) -> DataFrame:
    return _count_daily_activities(
        cohort.get_cohort_activity(campus.weighted_timeline(), members_df),
        "student_id",
        "tag",
    )


# Outcome report


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid response's raw date string and wall-clock timestamp, with the time zone dropped."""
    responses_df = outcome.parse_response_times(
        Campus(spark, data_dir).table("outcome_survey")
    )
    return responses_df.select("row_seq", "student_id", "date_text", "response_time")


def repaired_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses, correcting internship counts of zero where an employer is named."""
    return outcome.clean_responses(Campus(spark, data_dir).table("outcome_survey"))


def answer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome label and success flag."""
    flagged_df = outcome.with_success_flag(repaired_answers(spark, data_dir))
    return flagged_df.select("row_seq", "student_id", "outcome", "outcome_desc")


def answers_beside_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response's outcome label and survey year to the roster's values for that student."""
    responses_df = repaired_answers(spark, data_dir).selectExpr(
        "student_id",
        "row_seq",
        "outcome AS outcome_given",
        "survey_year AS survey_year_given",
    )
    roster_df = Campus(spark, data_dir).roster.selectExpr(
        "student_id", "outcome_desc AS outcome_kept", "survey_year AS survey_year_kept"
    )
    return skew_safe_join(responses_df, roster_df, ["student_id"])


def filled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undergraduate responses with missing values filled with `0`."""
    return outcome.fill_missing_response_values(
        Campus(spark, data_dir).table("outcome_survey")
    )


def first_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first response for each undergraduate."""
    return outcome.get_first_responses(Campus(spark, data_dir).table("outcome_survey"))


def numeric_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the roster's numeric columns; unparseable values such as `pending` or `3+` become null."""
    return outcome.cast_numeric_columns(Campus(spark, data_dir).roster).select(
        "student_id", *outcome.NUMERIC_COLUMN_TYPES
    )


def activity_before_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome report's pre-survey activity counts by respondent, day, event type and class year."""
    campus = Campus(spark, data_dir)
    timeline = campus.weighted_timeline(*outcome.TIMELINE_ATTRIBUTES)
    activity_df = outcome.get_pre_survey_activity(
        timeline, campus.table("outcome_survey")
    )
    return activity_df.groupBy(*activity_df.drop("pairs").columns).agg(
        F.sum("pairs").alias("pairs")
    )


def counts_by_type_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts by event type and class year into 20 columns per respondent and first-generation status."""
    campus = Campus(spark, data_dir)
    timeline = campus.weighted_timeline(*outcome.TIMELINE_ATTRIBUTES)
    return outcome.pivot_counts_by_type_and_year(
        timeline, campus.table("outcome_survey")
    )


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event type totals per respondent and first-generation status, exposing counts hidden by a status change."""
    totals_df = outcome.with_totals(counts_by_type_and_year(spark, data_dir))
    return totals_df.select("student_id", "fg", *outcome.TOTAL_COLUMNS)


def labelled_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide outcome report into one labelled row per count column."""
    return outcome.unpivot_counts(Campus(spark, data_dir).outcomes)


def outcome_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each count column of the outcome report and split its label into event type and class year."""
    totals_df = (
        labelled_outcome_counts(spark, data_dir)
        .groupBy("label")
        .agg(F.sum("activity_count").alias("activities"))
    )
    return outcome.split_label(totals_df)
