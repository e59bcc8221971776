"""Referral analyses: appointment completion rates and post-appointment engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    product,
)

from quadtrail.domain import EVENT_TYPES
from quadtrail.functions.terms import HALF_YEAR_CALENDAR, date_to_term
from quadtrail.functions.times import to_calendar_date
from quadtrail.reports.referral import (
    by_folded_email,
    dated_referrals,
    latest_anchors,
    with_folded_email,
)
from quadtrail.reports.timeline import Timeline, join_anchors
from quadtrail.sources.scratch import keeps_only_result, materialize


def compute_completion_rates(referrals: DataFrame) -> DataFrame:
    """Count total and completed bookings and people per half-year, after deduplicating bookings."""
    bookings = (
        dated_referrals(referrals)
        .filter("email IS NOT NULL")
        .groupBy(
            date_to_term("referral_day", HALF_YEAR_CALENDAR).alias("half_term"),
            "email",
            "date_text",
        )
        .agg(expr("count_if(completed = 'true') > 0 AS completed"))
    )
    per_person = bookings.groupBy("half_term", "email")
    per_person = per_person.agg(
        count("*").alias("booked"), count_if("completed").alias("kept")
    )
    return per_person.groupBy("half_term").agg(
        expr("sum(booked) AS bookings"),
        expr("sum(kept) AS completed_bookings"),
        expr("count(*) AS people"),
        expr("count_if(kept > 0) AS completed_people"),
        expr("count_if(kept > 0) / count(*) AS completion_rate"),
    )


def compare_before_after(
    timeline: Timeline, referrals: DataFrame, days: int = 90
) -> DataFrame:
    """Compare mean active days in the `days` before and after each person's latest appointment, per term and type."""
    anchors = latest_anchors(referrals)
    day_offset = datediff("activity_day", "anchor_day")
    active_day_counts = (
        join_anchors(
            by_folded_email(timeline),
            anchors.drop("term"),
            "email",
            F.abs(day_offset).between(1, days),
        )
        .select(
            "email",
            date_to_term("anchor_day").alias("term"),
            "event_type",
            day_offset.alias("offset"),
        )
        .distinct()
        .groupBy("email", "term", "event_type")
        .agg(
            expr("count_if(offset < 0) AS before"),
            expr("count_if(offset > 0) AS after"),
        )
        .groupBy("term", "event_type")
        .agg(
            expr("sum(before) AS days_before"),
            expr("sum(after) AS days_after"),
            expr("count_if(after > before) AS increased"),
            expr("count_if(after < before) AS decreased"),
        )
    )
    cohort_sizes = anchors.groupBy("term").agg(count("*").alias("people"))
    cohort_sizes = cohort_sizes.withColumn(
        "event_type", explode(lit(list(EVENT_TYPES)))
    )
    return (
        cohort_sizes.join(active_day_counts, ["term", "event_type"], "left")
        .fillna(0)
        .selectExpr(
            "term",
            "event_type",
            "people",
            "days_before / people AS mean_before",
            "days_after / people AS mean_after",
            "increased",
            "decreased",
        )
    )


@keeps_only_result
def estimate_time_to_return(timeline: DataFrame, referrals: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days from an appointment to the next activity.

    People who have not returned by the timeline's last day are right-censored on that day.
    """
    active_days = with_folded_email(timeline).select(
        "email", to_calendar_date("activity_time").alias("activity_day")
    )
    active_days = materialize(active_days.distinct())
    last_day = lit(active_days.agg(F.max("activity_day")).first()[0]).cast("date")
    first_returns = (
        latest_anchors(referrals)
        .filter(col("anchor_day") < last_day)
        .join(active_days, "email", "left")
        .groupBy("email", "anchor_day")
        .agg(
            expr(
                "min(activity_day) FILTER (WHERE activity_day > anchor_day) AS return_day"
            )
        )
    )
    durations = first_returns.groupBy(
        datediff(coalesce("return_day", last_day), "anchor_day").alias("days_after")
    ).agg(
        count("return_day").alias("returned"),
        expr("count_if(return_day IS NULL) AS censored"),
    )
    # There is one row per duration in days, so the date range bounds the size of these unpartitioned windows.
    at_risk = F.sum(expr("returned + censored")).over(
        Window.orderBy(desc("days_after"))
    )
    survival_probability = product(expr("1 - returned / at_risk")).over(
        Window.orderBy("days_after")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "days_after",
        "at_risk",
        "returned",
        "censored",
        survival_probability.alias("share_not_returned"),
    )
