"""Union and parse the five activity exports into one typed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from quadtrail.functions import loose_times
from quadtrail.functions.terms import date_to_term
from quadtrail.functions.text import null_if_missing
from quadtrail.functions.times import parse_timestamp
from quadtrail.operators.columns import (
    with_column_evaluated_once,
    select_existing_columns,
)
from quadtrail.operators.reshape import union_with_source_tag

ACTIVITY_COLUMNS = (
    "event_type",
    "student_id",
    "email",
    "events_name",
    "activity_time",
    "term",
    "exported_on",
)


def with_activity_time(
    df: DataFrame, guess_dates: bool = False, only_customary: bool = False
) -> DataFrame:
    """Parse `date_text` into `activity_time` and `term`. Both are null if the date is unparseable.

    With `guess_dates`, text in an unsupported format falls back to its most likely candidate
    timestamp, unless it is purely numeric.
    """
    parsed_df = with_column_evaluated_once(
        df, "activity_time", parse_timestamp("date_text")
    )
    if guess_dates:
        non_numeric_candidates = F.filter(
            "readings",
            lambda candidate: ~candidate.form.isin(*loose_times.NUMERIC_FORMATS),
        )
        best_timestamp = coalesce("activity_time", get(non_numeric_candidates, 0).time)
        parsed_df = with_column_evaluated_once(
            with_candidate_timestamps(parsed_df, only_customary),
            "activity_time",
            best_timestamp,
        ).drop("readings")
    return with_column_evaluated_once(parsed_df, "term", date_to_term("activity_time"))


def with_candidate_timestamps(
    parsed_df: DataFrame, only_customary: bool = False
) -> DataFrame:
    """Add candidate timestamps as `readings`, most likely first, for rows with a null `activity_time`."""
    is_unparsed = col("activity_time").isNull()
    df = with_column_evaluated_once(
        parsed_df,
        "_text",
        when(is_unparsed, loose_times.normalize_datetime_text("date_text")),
    )
    temp_columns = {
        "_fields": loose_times.extract_date_fields("_text"),
        "_seconds": loose_times.parse_seconds_of_day("_text"),
    }
    candidates = when(
        is_unparsed,
        loose_times.parse_timestamp_candidates("_text", "_fields", "_seconds"),
    )
    df = with_column_evaluated_once(
        df.withColumns(temp_columns), "readings", candidates
    ).drop("_text", *temp_columns)
    return (
        df.withColumn(
            "readings", loose_times.filter_common_formats("date_text", "readings")
        )
        if only_customary
        else df
    )


def normalize_date_text(df: DataFrame, only_customary: bool = False) -> DataFrame:
    """A list with each `date_text` that can be read or guessed written like `2024-03-05 14:07:09`, and others null."""
    parsed_df = with_activity_time(df, guess_dates=True, only_customary=only_customary)
    return parsed_df.withColumn("date_text", col("activity_time").cast("string")).drop(
        "activity_time", "term"
    )


def union_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming exports, keyed by activity type, leaving their raw values unchanged."""
    return union_with_source_tag(exports, "event_type")


def undated_activities(raw_df: DataFrame) -> DataFrame:
    """Convert missing IDs, emails and event names in unioned exports to null, for jobs that need no parsed dates."""
    if "events_name" not in raw_df.columns:
        raw_df = raw_df.withColumn("events_name", lit(None).cast("string"))
    return raw_df.withColumns(
        {name: null_if_missing(name) for name in ("student_id", "email", "events_name")}
    )


def parse_activities(raw_df: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Convert missing values to null and parse the dates of unioned exports. No rows are dropped."""
    return select_existing_columns(
        with_activity_time(undated_activities(raw_df), guess_dates), ACTIVITY_COLUMNS
    )


def filter_attributable(activities: DataFrame) -> DataFrame:
    """Return the activities that have both a student ID and a timestamp."""
    return activities.filter("student_id IS NOT NULL AND activity_time IS NOT NULL")
