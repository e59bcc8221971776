"""Engagement comparisons between presentation attendees and the control group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    try_divide,
    xxhash64,
)

from quadtrail.domain import COUNT_COLUMNS, EVENT_TYPES
from quadtrail.functions.terms import term_start
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import number_rows
from quadtrail.operators.reshape import unpivot_event_types
from quadtrail.reports.cohort import ATTENDEE, CONTROL, PLACEMENT_COLUMNS
from quadtrail.reports.timeline import Timeline, count_activities, join_anchors
from quadtrail.sources.scratch import keeps_only_result, materialize


def compare_means(counts: DataFrame) -> DataFrame:
    """Compare mean activity counts of attendees and controls per term and event type, with Welch's standard error."""
    agg_exprs = [
        expr(f"{agg_func}(activity_count) FILTER (WHERE tag = '{tag}') AS {name}_{tag}")
        for name, agg_func in {
            "n": "count",
            "mean": "avg",
            "variance": "var_samp",
        }.items()
        for tag in (ATTENDEE, CONTROL)
    ]
    return (
        unpivot_event_types(counts)
        .groupBy("term_code_key", "event_type")
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (variance_single, variance_no)",
            "mean_single - mean_no AS mean_difference",
            "sqrt(try_divide(variance_single, n_single) + try_divide(variance_no, n_no)) AS std_error",
        )
    )


def estimate_matched_effect(
    enrolled: Timeline, cohorts: DataFrame, days: int = 365
) -> DataFrame:
    """Compare attendees with controls matched on term, program and major, over `days` days from the term start.

    Each stratum's control mean is weighted by its number of attendees.
    """
    students = cohorts.dropna(subset=PLACEMENT_COLUMNS).withColumn(
        "first_day", term_start("term_code_key")
    )
    counts = count_activities(
        enrolled, students, datediff("activity_day", "first_day").between(0, days - 1)
    )
    group_means = counts.groupBy(*PLACEMENT_COLUMNS, "tag").agg(
        count("*").alias("students"), *(avg(name).alias(name) for name in COUNT_COLUMNS)
    )
    strata = (
        unpivot_event_types(group_means)
        .groupBy(*PLACEMENT_COLUMNS, "event_type")
        .agg(
            expr(f"max(students) FILTER (WHERE tag = '{ATTENDEE}') AS attendees"),
            expr(f"max(students) FILTER (WHERE tag = '{CONTROL}') AS controls"),
            expr(
                f"max(activity_count) FILTER (WHERE tag = '{ATTENDEE}') AS attendee_mean"
            ),
            expr(
                f"max(activity_count) FILTER (WHERE tag = '{CONTROL}') AS control_mean"
            ),
        )
    )
    program_stats = (
        strata.dropna()
        .groupBy("college_program", "event_type")
        .agg(
            expr("count(*) AS strata"),
            expr("sum(attendees) AS attendees"),
            expr("sum(controls) AS controls"),
            expr("sum(attendee_mean * attendees) / sum(attendees) AS attendee_mean"),
            expr(
                "sum(control_mean * attendees) / sum(attendees) AS matched_control_mean"
            ),
        )
    )
    return program_stats.withColumn(
        "lift", try_divide("attendee_mean", "matched_control_mean")
    )


def compute_response_curve(
    enrolled: Timeline, cohorts: DataFrame, first_week: int = -8, last_week: int = 15
) -> DataFrame:
    """Compute attendees' weekly activity relative to their presentation date, which starts week 0."""
    attendees = cohorts.filter(col("tag") == ATTENDEE).select(
        "student_id", "anchor_day"
    )
    week_offset = expr("CAST(floor(datediff(activity_day, anchor_day) / 7) AS INT)")
    weekly_counts = (
        join_anchors(
            enrolled,
            attendees,
            "student_id",
            week_offset.between(first_week, last_week),
        )
        .groupBy(week_offset.alias("week_offset"), "event_type")
        .agg(
            F.sum("row_weight").alias("activities"),
            count_distinct("student_id").alias("active_students"),
        )
    )
    grid = cohorts.sparkSession.range(
        first_week, last_week + 1, numPartitions=1
    ).select(
        col("id").cast("int").alias("week_offset"),
        explode(lit(list(EVENT_TYPES))).alias("event_type"),
    )
    total_attendees = attendees.agg(count("*")).scalar()
    filled_counts = grid.join(
        weekly_counts, ["week_offset", "event_type"], "left"
    ).fillna(0)
    return filled_counts.withColumn(
        "active_share", try_divide("active_students", total_attendees)
    )


@keeps_only_result
def draw_balanced_sample(cohorts: DataFrame, seed: int = 0) -> DataFrame:
    """Sample equal numbers of attendees and controls per term and program by downsampling the larger group.

    Students are ranked by a hash of the seed and their ID, so the sample is deterministic regardless
    of input order or partitioning, and is not biased toward low or high IDs.
    """
    stratum_cols = ["term_code_key", "college_program"]
    students = materialize(
        cohorts.dropna(subset=stratum_cols).select("student_id", "tag", *stratum_cols)
    )
    group_sizes = students.groupBy(*stratum_cols).agg(
        count_if(col("tag") == ATTENDEE).alias("attendees"),
        count_if(col("tag") == CONTROL).alias("controls"),
    )
    hashed = students.withColumn("lot", xxhash64(lit(seed), "student_id"))
    ranked = number_rows(hashed, [*stratum_cols, "tag"], ["lot", "student_id"], "draw")
    return (
        skew_safe_join(ranked, group_sizes, stratum_cols)
        .filter("draw <= least(attendees, controls)")
        .selectExpr(
            *students.columns,
            f"IF(tag = '{ATTENDEE}', attendees, controls) / least(attendees, controls) AS sample_weight",
        )
    )
