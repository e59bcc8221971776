"""Sequence analyses of student activity. `enrolled` is the activity timeline without double counting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
)

from quadtrail.domain import STUDENT_TERM
from quadtrail.functions.terms import date_to_term
from quadtrail.functions.times import to_calendar_date, to_wall_clock_seconds
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import first_per_key
from quadtrail.operators.reshape import fill_missing_days, union_by_name
from quadtrail.operators.sequences import asof_join, with_previous_event
from quadtrail.reports.timeline import enrolled_activities
from quadtrail.sources.scratch import keeps_only_result, materialize

# The activity types that complete each stage of the funnel.
FUNNEL_STAGES = (
    ("Logins",),
    ("Events", "Career_Fairs"),
    ("Appointments",),
    ("Applications",),
)

# The activity types that can be credited with a job application.
TOUCHPOINT_TYPES = ("Appointments", "Career_Fairs", "Events")


@keeps_only_result
def compute_funnel(
    activities: DataFrame,
    terms: DataFrame,
    raw_activities: DataFrame,
    stages: Sequence[Sequence[str]] = FUNNEL_STAGES,
) -> DataFrame:
    """Count students who reach each stage while enrolled, strictly after the previous stage, by start term.

    Each stage reads only its own activity tables, shuffles them at most once, and keeps one row
    per student. Skewed join keys are detected by sampling `raw_activities`.
    """
    terms = materialize(terms)
    starts = enrolled_activities(
        _filter_event_types(activities, stages[0]),
        terms,
        _filter_event_types(raw_activities, stages[0]),
    )
    starts = starts.groupBy("student_id").agg(F.min("activity_time").alias("started"))
    stage_dfs = [materialize(starts.withColumn("arrived", col("started")))]
    for event_types in stages[1:]:
        stage_events = _filter_event_types(activities, event_types)
        raw_events = _filter_event_types(raw_activities, event_types)
        conversions = (
            skew_safe_join(
                stage_events, stage_dfs[-1], ["student_id"], sample_from=raw_events
            )
            .filter("activity_time > arrived")
            .groupBy(*STUDENT_TERM, "started")
            .agg(F.min("activity_time").alias("arrived"))
            .join(terms, list(STUDENT_TERM), "left_semi")
        )
        stage_dfs.append(
            materialize(
                conversions.groupBy("student_id", "started").agg(
                    F.min("arrived").alias("arrived")
                )
            )
        )

    # Add a row with a null `arrived` per funnel entrant and stage, so every start term reports every stage.
    arrivals = [
        stage_df.withColumn("stage", lit(stage_number))
        for stage_number, stage_df in enumerate(stage_dfs, 1)
    ]
    placeholders = stage_dfs[0].selectExpr(
        "started", f"explode(sequence(1, {len(stages)})) AS stage"
    )
    return (
        union_by_name([*arrivals, placeholders])
        .groupBy(date_to_term("started").alias("start_term"), "stage")
        .agg(
            expr("count(arrived) AS students"),
            expr("count(arrived) / count_if(arrived IS NULL) AS share_of_start"),
            (
                avg(to_wall_clock_seconds("arrived") - to_wall_clock_seconds("started"))
                / 86400
            ).alias("mean_days"),
        )
    )


def _filter_event_types(activities: DataFrame, event_types: Sequence[str]) -> DataFrame:
    return activities.filter(col("event_type").isin(*event_types))


def compute_transitions(enrolled: DataFrame) -> DataFrame:
    """Compute transition counts, shares and mean gaps between activity types, after deduplicating events."""
    events = enrolled.select("student_id", "activity_time", "event_type").distinct()
    transitions = (
        with_previous_event(
            events, ["student_id"], "activity_time", ties=["event_type"]
        )
        .groupBy(
            col("previous.event_type").alias("from_type"),
            col("event_type").alias("to_type"),
        )
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT student_id) AS students"),
            expr("avg(gap_seconds) / 3600 AS mean_hours"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return transitions.select(
        "from_type",
        "to_type",
        "transitions",
        "students",
        share.alias("next_share"),
        "mean_hours",
    )


def attribute_applications(
    activities: DataFrame,
    terms: DataFrame,
    raw_activities: DataFrame,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Attribute each job application to the student's latest appointment, fair or event within `lookback`.

    Both must fall in enrolled `terms`. Skewed join keys are detected by sampling `raw_activities`.
    """
    keys = ["student_id", "activity_time"]
    raw_activities = _filter_event_types(
        raw_activities, ["Applications", *TOUCHPOINT_TYPES]
    )
    applications = enrolled_activities(
        _filter_event_types(activities, ["Applications"]), terms, raw_activities
    )
    applications = applications.groupBy(*keys).agg(count("*").alias("applications"))
    touchpoints = enrolled_activities(
        _filter_event_types(activities, TOUCHPOINT_TYPES), terms, raw_activities
    )
    touchpoints = first_per_key(
        touchpoints.select(*keys, "event_type", "events_name"),
        keys,
        ["event_type", "events_name"],
    )
    return asof_join(applications, touchpoints, *keys, lookback).selectExpr(
        "student_id",
        "activity_time AS application_time",
        "applications",
        "latest.event_type AS touch_type",
        "latest.activity_time AS touch_time",
        "latest.events_name AS touch_name",
    )


def count_rolling_active_students(
    enrolled: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact daily counts of distinct active students for each trailing window, sized in days.

    Each active day emits a +1 delta, then a -1 when the window expires or the student is next
    active, whichever comes first. A running sum of the deltas gives the counts without collecting
    sets of students or exploding each row across every day of the window.
    """
    next_active_day = lead("activity_day").over(
        Window.partitionBy("student_id").orderBy("activity_day")
    )
    active_days = enrolled.select(
        "student_id", to_calendar_date("activity_time").alias("activity_day")
    ).distinct()
    active_days = active_days.withColumn(
        "lasts", least(datediff(next_active_day, "activity_day"), lit(max(windows)))
    )
    # This aggregation leaves only a few rows per calendar day, regardless of the number of students.
    intervals = (
        active_days.groupBy("activity_day", "lasts")
        .count()
        .withColumn("last_day", expr("max(activity_day) OVER ()"))
    )
    deltas = (
        intervals.withColumn("width", explode(lit(list(windows))))
        .selectExpr(
            "width",
            "last_day",
            """stack(2, activity_day, count, date_add(activity_day, least(lasts, width)), -count)
               AS (activity_day, change)""",
        )
        .filter("activity_day <= last_day")
        .groupBy("activity_day")
        .agg(
            *(
                expr(f"sum(IF(width = {width}, change, 0)) AS change_{width}")
                for width in windows
            )
        )
    )
    cumulative_window = Window.orderBy("activity_day")
    active_counts = [
        F.sum(f"change_{width}").over(cumulative_window).alias(f"active_{width}d")
        for width in windows
    ]
    return fill_missing_days(deltas, [], "activity_day").select(
        "activity_day", *active_counts
    )
