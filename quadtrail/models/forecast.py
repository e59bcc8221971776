"""Forecast weekly demand per service and program to support staffing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, datediff, expr, floor, lit

from quadtrail.functions.times import to_calendar_date

_WEEKS_PER_YEAR = 52

# Exponential decay factor: the weight of each year relative to the following year.
_DECAY = 0.5

# Pseudocount added to each yearly total so that noise in a low-volume series is not mistaken for growth.
_LEVEL_PRIOR = 20


def forecast_demand(
    enrolled: DataFrame, first_monday: date = date(2025, 9, 1), weeks: int = 16
) -> DataFrame:
    """Forecast distinct students per week starting at `first_monday`, alongside the actual counts.

    The forecast is the week's seasonal share of the year, pooled over the full history of the series,
    times the total of the last 52 weeks. Rows on or after `first_monday` are used only for the actuals.
    """
    if first_monday.weekday() or not 0 < weeks <= _WEEKS_PER_YEAR:
        raise ValueError("a forecast starts on a Monday and covers 1 to 52 weeks")
    series_keys = ("event_type", "college_program")
    weekly_df = (
        enrolled.filter("college_program IS NOT NULL")
        .groupBy(
            *series_keys,
            floor(
                datediff(to_calendar_date("activity_time"), lit(first_monday)) / 7
            ).alias("week"),
        )
        .agg(count_distinct("student_id").alias("students"))
    )
    # Each series' map has one entry per week, so its size is bounded by the date range.
    history_df = (
        weekly_df.withColumn("age", expr(f"-1 - floor(week / {_WEEKS_PER_YEAR})"))
        .groupBy(*series_keys)
        .agg(
            expr("map_from_entries(collect_list(struct(week, students))) AS by_week"),
            expr("max(age) AS oldest"),
            expr("sum(IF(age = 0, students, 0)) AS last_year"),
            expr(f"sum(IF(age >= 0, students * pow({_DECAY}, age), 0)) AS all_years"),
        )
    )
    scale_sql = f"(last_year + {_LEVEL_PRIOR}) / (all_years + {_decayed_sum_sql(str(_LEVEL_PRIOR))})"
    seasonal_sum_sql = _decayed_sum_sql(
        f"coalesce(by_week[week - {_WEEKS_PER_YEAR} * (age + 1)], 0)"
    )
    return (
        history_df.filter("oldest >= 0")
        .withColumn("week", expr(f"explode(sequence(0, {weeks - 1}))"))
        .selectExpr(
            *series_keys,
            f"date_add(DATE '{first_monday}', 7 * week) AS week_start",
            "coalesce(by_week[week], 0) AS actual_students",
            f"{scale_sql} * {seasonal_sum_sql} AS forecast_students",
        )
    )


def _decayed_sum_sql(value_sql: str) -> str:
    """Build SQL for the exponentially decayed sum of `value_sql` over each `age`, in years, of a series."""
    return f"aggregate(sequence(0, oldest), 0D, (total, age) -> total + pow({_DECAY}, age) * {value_sql})"
