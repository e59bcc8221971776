"""Entry points that run each analysis on a data directory. Keyword options are forwarded to the underlying function."""

from pyspark.sql import DataFrame, SparkSession

from quadtrail.campus import Campus
from quadtrail.insights import (
    cohorts,
    events,
    journeys,
    outcomes,
    participation,
    referrals,
    sketches,
)
from quadtrail.reports.cohort import count_cohort_activities
from quadtrail.reports.outcome import build_outcome_long


def referral_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment completion rates for referred people, per half-year."""
    return referrals.compute_completion_rates(
        Campus(spark, data_dir).table("referrals")
    )


def referral_before_after(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare referred people's active days before and after their appointment."""
    campus = Campus(spark, data_dir)
    return referrals.compare_before_after(
        campus.unweighted_timeline(), campus.table("referrals"), **options
    )


def referral_time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from an appointment to the next activity."""
    campus = Campus(spark, data_dir)
    return referrals.estimate_time_to_return(
        campus.enrolled_activities(), campus.table("referrals")
    )


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean engagement of attendees and controls per term and event type, including inactive students."""
    campus = Campus(spark, data_dir)
    return cohorts.compare_means(
        count_cohort_activities(campus.weighted_timeline(), campus.cohorts)
    )


def cohort_matched_effect(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare attendees with controls matched on term, program and major."""
    campus = Campus(spark, data_dir)
    return cohorts.estimate_matched_effect(
        campus.unweighted_timeline(), campus.cohorts, **options
    )


def presentation_response_curve(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return attendees' weekly activity before and after the presentation they attended."""
    campus = Campus(spark, data_dir)
    return cohorts.compute_response_curve(
        campus.unweighted_timeline(), campus.cohorts, **options
    )


def balanced_cohort_sample(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Draw a reproducible sample with equal numbers of attendees and controls per term and program."""
    return cohorts.draw_balanced_sample(Campus(spark, data_dir).cohorts, **options)


def outcome_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graduate success and internship metrics by year, program and major, with subtotals."""
    return outcomes.roll_up_outcome_rates(Campus(spark, data_dir).roster)


def outcome_by_engagement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return graduate success rates by event type, class year and engagement band."""
    return outcomes.compute_success_by_engagement(
        build_outcome_long(Campus(spark, data_dir).outcomes), **options
    )


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank correlation between each activity total and success, per program."""
    return outcomes.compute_rank_correlations(Campus(spark, data_dir).outcomes)


def survey_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of departing seniors with a valid survey response."""
    campus = Campus(spark, data_dir)
    terms = campus.student_terms("college_year", "college_program")
    return outcomes.compute_response_rates(
        outcomes.get_departing_seniors(terms, campus.roster)
    )


def student_term_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per undergraduate and enrolled term, including inactive students."""
    return Campus(spark, data_dir).engagement(
        "college_year", "college_program", "college_major"
    )


def participation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled and engaged students for every combination of term, program and class year."""
    return participation.build_participation_cube(
        Campus(spark, data_dir).engagement("college_year", "college_program")
    )


def participation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each demographic group's use of career services with that of all other students."""
    return participation.compute_participation_gaps(
        Campus(spark, data_dir).engagement(*participation.DEMOGRAPHIC_COLUMNS)
    )


def persistence_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fall-to-fall re-enrollment rates by the number of service types used in the earlier fall."""
    campus = Campus(spark, data_dir)
    return participation.compute_persistence(
        campus.engagement("college_year"), campus.student_terms()
    )


def engagement_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each term's newly active students stay enrolled and active."""
    return participation.compute_retention(Campus(spark, data_dir).engagement())


def unengaged_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undergraduates inactive in the latest term, with their last activity and email."""
    campus = Campus(spark, data_dir)
    return participation.find_unengaged_students(
        campus.engagement("college_year", "college_program"), campus.activities
    )


def major_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's program and major history, with the term range of each period."""
    return participation.build_major_history(
        Campus(spark, data_dir).student_terms("college_program", "college_major")
    )


def engagement_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the conversion funnel from first login to event or fair, appointment and job application."""
    campus = Campus(spark, data_dir)
    return journeys.compute_funnel(
        campus.activities, campus.student_terms(), campus.delivered, **options
    )


def application_attribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Attribute each job application to the latest preceding appointment, fair or event."""
    campus = Campus(spark, data_dir)
    return journeys.attribute_applications(
        campus.activities, campus.student_terms(), campus.delivered, **options
    )


def rolling_active_students(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return rolling 1-, 7- and 28-day counts of active undergraduates for every day."""
    return journeys.count_rolling_active_students(
        Campus(spark, data_dir).enrolled_activities(), **options
    )


def top_events_per_term(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each term's best-attended events with their first-time attendee counts."""
    return events.rank_top_events(
        Campus(spark, data_dir, ["Events"]).enrolled_activities(), **options
    )


def frequent_event_sets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find sets of events that are frequently attended by the same students."""
    return events.find_frequent_event_sets(
        Campus(spark, data_dir, ["Events"]).undated_activities, **options
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find automated or shared accounts that produce a disproportionate share of a feed's rows in a year."""
    return sketches.find_heavy_hitters(Campus(spark, data_dir).activities, **options)
