"""The outcome report: graduates' activity before they responded to the first-destination survey."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    substring_index,
)

from quadtrail.domain import CLASS_YEARS, COUNT_COLUMNS, EVENT_TYPES, STUDENT_TERM
from quadtrail.functions.text import recode
from quadtrail.functions.times import parse_timestamp
from quadtrail.operators.columns import (
    nullify_missing_values,
    with_column_evaluated_once,
)
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import first_per_key
from quadtrail.operators.reshape import build_pivot_sums
from quadtrail.reports.timeline import Timeline, attach_counts, join_anchors

# Maps each survey outcome option to whether it counts as a success ("1") or not ("0").
SUCCESS_FLAGS = {
    "Employed Full-Time": "1",
    "Employed Part-Time": "1",
    "Employed (Unknown Hours Worked)": "1",
    "Pursuing Continuing Education": "1",
    "Serving in the Military": "1",
    "Volunteer or Service Program": "1",
    "Seeking Employment": "0",
    "Not Seeking Employment": "0",
}

BACKGROUND_COLUMNS = (
    "gender",
    "honors_college",
    "gpa",
    "athlete_status",
    "urm_status",
    "survey_year",
    "college_program",
    "college_major",
)

# The enrollment columns that the timeline must include for this report.
TIMELINE_ATTRIBUTES = ("college_year", "fg")

# Maps each "<activity type> <class year>" label to its column name in the wide report.
TYPE_YEAR_COLUMNS = {
    f"{event_type} {year}": f"{event_type}_{year}".lower()
    for event_type in EVENT_TYPES
    for year in CLASS_YEARS
}
TOTAL_COLUMNS = tuple(f"total_{name}" for name in COUNT_COLUMNS)

NUMERIC_COLUMN_TYPES = {"outcome": "INT", "internships": "DOUBLE", "gpa": "DOUBLE"}

_VALID_RESPONSE_FILTER = "college_level = 'Undergraduate' AND outcome IS NOT NULL"


def clean_responses(survey: DataFrame) -> DataFrame:
    """Convert missing values to null, and correct `internships` from 0 to 1 when an employer is named."""
    corrected_internships = expr(
        "IF(internships = '0' AND internship_emp IS NOT NULL, '1', internships)"
    )
    return nullify_missing_values(survey).withColumn(
        "internships", corrected_internships
    )


def parse_response_times(survey: DataFrame) -> DataFrame:
    """Parse `response_time` and drop responses without a student ID or a valid timestamp."""
    df = with_column_evaluated_once(
        nullify_missing_values(survey), "response_time", parse_timestamp("date_text")
    )
    return df.filter("student_id IS NOT NULL AND response_time IS NOT NULL")


def with_success_flag(
    responses: DataFrame, flags: Mapping[str, str] = SUCCESS_FLAGS
) -> DataFrame:
    """Copy the label to `outcome_desc` and recode `outcome` to its success flag, or null for an unknown label."""
    return responses.withColumns(
        {"outcome": recode("outcome", flags), "outcome_desc": col("outcome")}
    )


def fill_missing_response_values(survey: DataFrame) -> DataFrame:
    """Return undergraduate responses that have an outcome, filling every null (even the student ID) with `0`."""
    df = clean_responses(survey).filter(_VALID_RESPONSE_FILTER)
    return df.select(
        "student_id", "outcome", "internships", *BACKGROUND_COLUMNS, "row_seq"
    ).fillna("0")


def get_first_responses(survey: DataFrame) -> DataFrame:
    """Return each undergraduate's first valid response in file order, with nulls filled."""
    return first_per_key(
        fill_missing_response_values(survey), ["student_id"], ["row_seq"]
    )


def build_outcome_roster(
    survey: DataFrame, flags: Mapping[str, str] = SUCCESS_FLAGS
) -> DataFrame:
    """Return one row per undergraduate respondent, with a success flag and a corrected internship count."""
    flagged_df = with_success_flag(get_first_responses(survey), flags)
    return flagged_df.select(
        "student_id", "outcome", "outcome_desc", "internships", *BACKGROUND_COLUMNS
    )


def get_pre_survey_activity(timeline: Timeline, survey: DataFrame) -> DataFrame:
    """Return respondents' activity, with `pairs` counting each row once per response that it precedes.

    An activity day precedes a response if it starts before the response time, and one day may have
    several rows. To avoid materializing every activity-response pair, each respondent is joined once,
    with sorted arrays of their cutoff dates and the number of responses that each date precedes.
    """
    cutoff_day = expr("CAST(response_time - INTERVAL 1 SECOND AS DATE) AS day")
    daily_counts = (
        parse_response_times(survey).groupBy("student_id", cutoff_day).count()
    )
    cumulative_counts = daily_counts.withColumn(
        "later",
        F.sum("count").over(Window.partitionBy("student_id").orderBy(desc("day"))),
    )
    respondents = cumulative_counts.groupBy("student_id").agg(
        F.max("day").alias("last_day"),
        sort_array(collect_list("day")).alias("days"),
        sort_array(collect_list("later"), asc=False).alias("later"),
    )
    df = join_anchors(
        timeline,
        respondents,
        "student_id",
        "activity_day <= last_day",
        TIMELINE_ATTRIBUTES,
    )
    # Binary search for the number of cutoff dates before the activity. The calendar has fewer than 2^17 days.
    cutoff_index_expr = """aggregate(sequence(16, 0), 0, (found, bit) ->
        found + IF(get(days, found + shiftleft(1, bit) - 1) < activity_day, shiftleft(1, bit), 0))"""
    pairs_expr = f"row_weight * later[IF(activity_day <= days[0], 0, {cutoff_index_expr})] AS pairs"
    return df.selectExpr(
        "student_id", "fg", "event_type", "college_year", "activity_day", pairs_expr
    )


def count_pre_survey_activities(timeline: Timeline, survey: DataFrame) -> DataFrame:
    """Count each respondent's pre-survey activities by type and by the class year in which they occurred."""
    activity_df = get_pre_survey_activity(timeline, survey)
    return activity_df.groupBy("student_id", "fg", "event_type", "college_year").agg(
        F.sum("pairs").alias("activity_count")
    )


def pivot_counts_by_type_and_year(timeline: Timeline, survey: DataFrame) -> DataFrame:
    """Pivot pre-survey counts into twenty type-year columns, with one row per student and first-generation value."""
    pivot_sums = build_pivot_sums(
        "concat(event_type, ' ', college_year)", TYPE_YEAR_COLUMNS, "pairs"
    )
    return (
        get_pre_survey_activity(timeline, survey)
        .groupBy("student_id", "fg")
        .agg(*pivot_sums)
    )


def with_totals(counts: DataFrame) -> DataFrame:
    """Add each activity type's total over the four class years."""
    sum_exprs = [
        " + ".join(f"{name}_{year.lower()}" for year in CLASS_YEARS)
        for name in COUNT_COLUMNS
    ]
    return counts.selectExpr(
        "*",
        *(f"{sum_expr} AS {name}" for sum_expr, name in zip(sum_exprs, TOTAL_COLUMNS)),
    )


def build_outcome_wide(
    timeline: Timeline, survey: DataFrame, flags: Mapping[str, str] = SUCCESS_FLAGS
) -> DataFrame:
    """Join the roster to each respondent's pre-survey activity counts by type and class year.

    If the registrar changed a student's `fg`, only the activity under its smallest value is counted,
    with null sorting as the string `nan`. Respondents without activity have `fg` set to `0`.
    """
    counts = first_per_key(
        pivot_counts_by_type_and_year(timeline, survey),
        ["student_id"],
        ["coalesce(fg, 'nan')"],
    )
    roster = build_outcome_roster(survey, flags)
    joined_df = roster.join(
        counts.withColumn("active", lit(True)), "student_id", "left"
    )
    zero_fill_exprs = [
        f"coalesce({name}, 0) AS {name}" for name in TYPE_YEAR_COLUMNS.values()
    ]
    return with_totals(
        joined_df.selectExpr(
            *roster.columns, "IF(active, fg, '0') AS fg", *zero_fill_exprs
        )
    )


def unpivot_counts(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per respondent and count column, with a `label` such as `Career_Fairs Junior`."""
    id_columns = [
        name for name in wide_df.columns if name not in TYPE_YEAR_COLUMNS.values()
    ]
    column_to_label = {name: label for label, name in TYPE_YEAR_COLUMNS.items()}
    return wide_df.withColumnsRenamed(column_to_label).unpivot(
        id_columns, None, "label", "activity_count"
    )


def split_label(df: DataFrame) -> DataFrame:
    """Split `label` into `event_type` and `college_year` columns."""
    return df.withColumns(
        {
            "event_type": substring_index("label", " ", 1),
            "college_year": substring_index("label", " ", -1),
        }
    )


def build_outcome_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide outcome report to one row per respondent, activity type and class year."""
    long_df = split_label(unpivot_counts(wide_df))
    return long_df.select(
        *long_df.drop("label", "activity_count").columns, "activity_count"
    )


def cast_numeric_columns(roster: DataFrame) -> DataFrame:
    """Cast the roster's numeric columns. Decimal commas are accepted; unparseable values become null."""
    return roster.withColumns(
        {
            name: expr(f"try_cast(replace({name}, ',', '.') AS {data_type})")
            for name, data_type in NUMERIC_COLUMN_TYPES.items()
        }
    )


def build_deduplicated_outcome_counts(
    activities: DataFrame, student_terms: DataFrame, survey: DataFrame
) -> DataFrame:
    """Build the corrected report: each graduate's latest response, with strictly earlier activities counted once.

    Activities are aggregated per term before the enrollment join, so they are shuffled at most once.
    """
    latest_responses = (
        parse_response_times(survey)
        .filter(_VALID_RESPONSE_FILTER)
        .groupBy("student_id")
        .agg(
            F.max("response_time").alias("response_time"),
            max_by("outcome", struct("response_time", "row_seq")).alias("outcome"),
            count("*").alias("responses"),
        )
    )
    pre_survey_counts = (
        skew_safe_join(
            activities,
            latest_responses.select("student_id", "response_time"),
            ["student_id"],
        )
        .filter("activity_time < response_time")
        .groupBy(*STUDENT_TERM, "event_type")
        .agg(count("*").alias("activities"))
        .join(student_terms, list(STUDENT_TERM), "left_semi")
    )
    roster = with_success_flag(latest_responses).select(
        "student_id", "response_time", "outcome", "outcome_desc", "responses"
    )
    return attach_counts(roster, pre_survey_counts, "student_id", "activities")
