"""Input data profiling: missing values, date formats, delivery delays and daily volumes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    sort_array,
    when,
)

from quadtrail.functions.quoting import quote_identifier, quote_literal
from quadtrail.functions.terms import term_end
from quadtrail.functions.text import null_if_missing
from quadtrail.functions.times import detect_date_format, to_calendar_date
from quadtrail.operators.reshape import (
    fill_missing_days,
    union_by_name,
    union_with_source_tag,
)
from quadtrail.reports.activities import with_activity_time


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, missing-value tokens, padding and cardinality per string column, scanning each table once."""
    string_cols = {
        name: [column for column, dtype in table.dtypes if dtype == "string"]
        for name, table in tables.items()
    }
    unpivoted = {
        name: table.unpivot(
            [],
            [quote_identifier(column) for column in string_cols[name]],
            "column_name",
            "text",
        )
        for name, table in tables.items()
    }
    value_counts = (
        union_with_source_tag(unpivoted, "table_name")
        .groupBy("table_name", "column_name", "text")
        .count()
    )

    # Add a zero-count row per column so that the columns of an empty table still appear in the result.
    values_sql = ", ".join(
        f"({quote_literal(name)}, {quote_literal(column)}, 0)"
        for name in string_cols
        for column in string_cols[name]
    )
    placeholders = value_counts.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS listed(table_name, column_name, count)"
    )
    return (
        union_by_name([value_counts, placeholders])
        .withColumn("value", null_if_missing("text"))
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(text IS NULL, count, 0)) AS null_count"),
            expr(
                "sum(IF(text IS NOT NULL AND value IS NULL, count, 0)) AS token_count"
            ),
            expr(
                "sum(IF(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS padded_count"
            ),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
        )
    )


def profile_date_formats(raw_activities: DataFrame) -> DataFrame:
    """Count the rows of each activity export by date format, including missing and unparseable dates."""
    date_format = (
        when(col("activity_time").isNotNull(), detect_date_format("date_text"))
        .when(null_if_missing("date_text").isNull(), "missing")
        .otherwise("unreadable")
    )
    format_stats = (
        with_activity_time(raw_activities)
        .groupBy("event_type", date_format.alias("date_form"))
        .agg(
            count("*").alias("row_count"),
            F.min("activity_time").alias("first_time"),
            F.max("activity_time").alias("last_time"),
        )
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("event_type"))
    return format_stats.select(
        "event_type",
        "date_form",
        "row_count",
        share.alias("row_share"),
        "first_time",
        "last_time",
    )


def profile_late_deliveries(activities: DataFrame) -> DataFrame:
    """Summarize the delay in days between an activity and its export, per activity type and term.

    The exact 99th percentile is computed from a histogram of whole days, which avoids sorting each group's rows.
    """
    delays = (
        activities.filter("activity_time IS NOT NULL")
        .groupBy(
            "event_type",
            "term",
            datediff("exported_on", to_calendar_date("activity_time")).alias("delay"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("exported_on") > term_end("term")).alias("after_term"),
        )
    )
    window = Window.partitionBy("event_type", "term")
    reaches_p99 = (
        F.sum("row_count").over(window.orderBy("delay")) * 100
        >= F.sum("row_count").over(window) * 99
    )
    return (
        delays.withColumn("covers_most", reaches_p99)
        .groupBy("event_type", "term")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(IF(delay > 1, row_count, 0)) AS late_rows"),
            expr("sum(after_term) AS after_term_rows"),
            expr("min(delay) FILTER (WHERE covers_most) AS p99_delay"),
            expr("max(delay) AS max_delay"),
        )
    )


def detect_daily_volume_anomalies(
    activities: DataFrame,
    weeks: int = 8,
    min_baseline: float = 5,
    spike_factor: float = 3,
) -> DataFrame:
    """Flag gaps and spikes in each feed's daily volume against the median of the same weekday in recent weeks."""
    daily_counts = (
        activities.filter("activity_time IS NOT NULL")
        .groupBy("event_type", to_calendar_date("activity_time").alias("activity_day"))
        .agg(count("*").alias("row_count"))
    )
    window = Window.partitionBy("event_type").orderBy("activity_day")
    same_weekday_counts = sort_array(
        array(
            *(lag("row_count", 7 * week).over(window) for week in range(1, weeks + 1))
        )
    )
    # Nulls sort first, so a null first element means there is not enough history.
    median_expr = f"IF(earlier[0] IS NOT NULL, (earlier[{(weeks - 1) // 2}] + earlier[{weeks // 2}]) / 2, NULL)"
    flag_expr = f"""CASE WHEN baseline IS NULL OR baseline < {min_baseline} THEN 'unrated' WHEN row_count = 0 THEN 'gap'
                    WHEN row_count > {spike_factor} * baseline THEN 'spike' ELSE 'normal' END"""
    return (
        fill_missing_days(daily_counts, ["event_type"], "activity_day")
        .withColumn("earlier", same_weekday_counts)
        .withColumn("baseline", expr(median_expr))
        .withColumn("flag", expr(flag_expr))
        .drop("earlier")
    )
