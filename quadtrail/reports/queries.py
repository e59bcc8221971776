"""Entry points that run the timeline and its reports on a directory of input tables.

Queries that take `output_dir` write their result there, or to a temporary directory if it is
omitted, and return the stored result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadtrail.campus import Campus
from quadtrail.reports import cohort, outcome
from quadtrail.reports.enrollment import RECORD_COLUMNS


def stack_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all five activity exports into one typed table, with each row's academic term."""
    return Campus(spark, data_dir).activities


def clean_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct undergraduate enrollment rows with a normalized term."""
    return Campus(spark, data_dir).enrollment


def student_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one enrollment record per undergraduate and term."""
    return Campus(spark, data_dir).student_terms(*RECORD_COLUMNS)


def timeline_one_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline without double counting, preserving the time of day."""
    enrollment_columns = ("college_year", "college_program", "college_major")
    df = Campus(spark, data_dir).enrolled_activities(*enrollment_columns)
    return df.select(
        "student_id",
        "email",
        "term",
        "activity_time",
        "event_type",
        "events_name",
        *enrollment_columns
    )


def cohort_assignment(
    spark: SparkSession, data_dir: str, last_year: int = cohort.LAST_YEAR
) -> DataFrame:
    """Return presentation attendees with their anchor date, and the freshmen who serve as controls."""
    campus = Campus(spark, data_dir)
    return cohort.assign_cohorts(campus.attendance, campus.enrollment, last_year)


def cohort_wide_by_dose(
    spark: SparkSession, data_dir: str, last_year: int = cohort.LAST_YEAR
) -> DataFrame:
    """Count activities by type after zero, one or several presentations, including inactive students."""
    campus = Campus(spark, data_dir)
    return cohort.build_cohort_wide_by_dose(
        campus.unweighted_timeline(), campus.attendance, campus.enrollment, last_year
    )


def outcome_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per undergraduate respondent, with a success flag."""
    return Campus(spark, data_dir).roster


def pre_survey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each respondent's pre-survey activities by type and class year."""
    campus = Campus(spark, data_dir)
    return outcome.count_pre_survey_activities(
        campus.weighted_timeline(*outcome.TIMELINE_ATTRIBUTES),
        campus.table("outcome_survey"),
    )


def outcome_counts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graduate's latest response, with every earlier activity counted once."""
    campus = Campus(spark, data_dir)
    return outcome.build_deduplicated_outcome_counts(
        campus.activities, campus.student_terms(), campus.table("outcome_survey")
    )
