"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from quadtrail.operators.sequences import with_previous_event
from quadtrail.reports.activities import filter_attributable


def build_student_sketches(activities: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of students per term and type (by default at most 32 KB, ~0.6% standard error)."""
    return (
        filter_attributable(activities)
        .groupBy("term", "event_type")
        .agg(
            count("*").alias("activities"),
            hll_sketch_agg("student_id", precision).alias("students"),
        )
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per term and event type from the sketches alone, with subtotals labeled `all`."""
    merged = sketches.cube("term", "event_type").agg(
        F.sum("activities").alias("activities"),
        hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
    )
    return merged.fillna("all")


def estimate_return_gap_percentiles(
    enrolled: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of the gap between a student's consecutive activities of the same type.

    Gaps are grouped by the later activity's class year. The relative rank error is at most 1 / `accuracy`.
    """
    events = enrolled.select(
        "student_id", "event_type", "activity_time", "college_year"
    ).distinct()
    estimates = percentile_approx(
        "gap_seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_previous_event(events, ["student_id", "event_type"], "activity_time")
        .groupBy("event_type", "college_year")
        .agg(
            lit(list(percentiles)).alias("percentile"),
            count("*").alias("gaps"),
            estimates.alias("gap_seconds"),
        )
        .select(
            "event_type",
            "college_year",
            "gaps",
            inline(arrays_zip("percentile", "gap_seconds")),
        )
        .select("event_type", "college_year", "percentile", "gaps", "gap_seconds")
    )


def find_heavy_hitters(activities: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find IDs with at least `min_share` of a feed's rows in a year. IDs just below that share may also appear.

    A frequent-items sketch has a count error of at most 3.5 * rows / tracked IDs. It is sized for an error
    of a tenth of `min_share`, and the threshold is lowered by that amount, so there are no false negatives.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    top_k_sql = f"approx_top_k(student_id, {math.ceil(1 / (threshold - max_error))}, {math.ceil(3.5 / max_error)})"
    return (
        filter_attributable(activities)
        .groupBy("event_type", year("activity_time").alias("activity_year"))
        .agg(count("*").alias("group_rows"), expr(top_k_sql).alias("top"))
        .selectExpr(
            "event_type",
            "activity_year",
            "group_rows",
            "inline(top) AS (student_id, approx_rows)",
        )
        .filter(col("approx_rows") >= col("group_rows") * threshold)
        .select(
            "event_type", "activity_year", "student_id", "group_rows", "approx_rows"
        )
    )
