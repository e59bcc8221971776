"""Skew-resistant operators over each key's time-ordered events.

A window partitioned by key alone would sort an automated account's entire history in one task, and
a range join would be quadratic in its rows. These operators bucket time into blocks and partition
by key and block. Input timestamps are unique per key, so block duration bounds the partition size.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from quadtrail.functions.times import to_wall_clock_seconds
from quadtrail.operators.reshape import union_by_name

BLOCK_SECONDS = 28 * 86400


def with_previous_event(
    events: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Return every event except each key's first, with the `gap_seconds` since the previous event.

    `ties` lists tie-breaker columns for simultaneous events; `previous` holds the earlier event's values.
    Only the first and last event of each block are included in the cross-block window.
    """
    order_cols = ["_second", *ties]
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    lagged = (
        events.withColumn("_second", to_wall_clock_seconds(time_col))
        .withColumn("_block", expr(f"floor(_second / {BLOCK_SECONDS})"))
        .withColumns(
            {
                "previous": lag(struct(*order_cols)).over(block_window),
                "_next": lead("_second").over(block_window),
            }
        )
    )
    cross_block_lag = lag(struct(*order_cols)).over(
        Window.partitionBy(*keys).orderBy(*order_cols)
    )
    boundary_events = lagged.filter("previous IS NULL OR _next IS NULL")
    boundary_events = boundary_events.withColumn(
        "previous", when(col("previous").isNull(), cross_block_lag)
    )
    paired = union_by_name([lagged, boundary_events]).filter("previous IS NOT NULL")
    return paired.selectExpr(
        *events.columns, "previous", "_second - previous._second AS gap_seconds"
    )


def asof_join(
    df: DataFrame, events: DataFrame, key: str, time_col: str, lookback: timedelta
) -> DataFrame:
    """Add a `latest` struct with the key's most recent event at or up to `lookback` before each row's time.

    The block size equals the lookback, so each event is only needed in its own block and the next.
    """
    seconds = int(lookback.total_seconds())
    left = df.select(
        "*", to_wall_clock_seconds(time_col).alias("_second"), lit(0).alias("_shift")
    )
    right = events.select(
        key,
        to_wall_clock_seconds(time_col).alias("_second"),
        struct(*events.columns).alias("_event"),
    )
    right = right.selectExpr("*", "explode(array(0, 1)) AS _shift")

    block_window = Window.partitionBy(key, "_block").orderBy(
        "_second", col("_event").isNull()
    )
    last_event = last(
        expr("IF(_event IS NULL, NULL, struct(_second, _event))"), ignorenulls=True
    )
    return (
        union_by_name([left, right])
        .withColumn("_block", expr(f"floor(_second / {max(seconds, 1)}) + _shift"))
        .withColumn(
            "_last",
            last_event.over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .filter("_event IS NULL")
        .selectExpr(
            *df.columns,
            f"IF(_second - _last._second <= {seconds}, _last._event, NULL) AS latest",
        )
    )


def count_following_events(
    anchors: DataFrame, events: DataFrame, key: str, time_col: str, horizon: timedelta
) -> DataFrame:
    """For each anchor, count the `following` events strictly after it and within `horizon`.

    `first_following` is the timestamp of the earliest one. The count is the difference between the
    running counts at the two endpoints of the anchor's interval.
    """
    seconds = int(horizon.total_seconds())
    block_expr = f"floor(_start / {max(seconds, 1)})"
    endpoints = anchors.select(
        key, time_col, to_wall_clock_seconds(time_col).alias("_start")
    ).selectExpr(
        key,
        time_col,
        f"{block_expr} AS _block",
        f"stack(2, 1, _start, -1, _start + {seconds}) AS (_sign, _second)",
    )
    candidates = events.select(
        key,
        col(time_col).alias("_event"),
        to_wall_clock_seconds(time_col).alias("_start"),
    ).selectExpr(
        key,
        "_event",
        f"explode(array({block_expr}, {block_expr} - 1)) AS _block",
        "_start AS _second",
    )
    # In descending time order, an endpoint sorts before events in the same second, so its count excludes them.
    desc_window = Window.partitionBy(key, "_block").orderBy(
        desc("_second"), asc_nulls_first("_event")
    )
    desc_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        union_by_name([endpoints, candidates])
        .withColumns(
            {
                "_later": count("_event").over(desc_window),
                "_next": F.min("_event").over(desc_window),
            }
        )
        .filter("_sign IS NOT NULL")
        .groupBy(key, "_block", time_col)
        .agg(expr("sum(_sign * _later) AS following"), F.min("_next").alias("_first"))
        .selectExpr(
            key,
            time_col,
            "following",
            "IF(following > 0, _first, NULL) AS first_following",
        )
    )


def merge_intervals(
    intervals: DataFrame, key: str, start: str, end: str, weight: str, gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart, summing their `weight`.

    An interval is replicated to every block that it or its trailing gap overlaps, but its weight counts
    only in the first. Merged intervals within a single block are final; the rest are merged again per key.
    """
    seconds = int(gap.total_seconds())
    first_block = floor(to_wall_clock_seconds(start) / BLOCK_SECONDS)
    last_block = floor((to_wall_clock_seconds(end) + seconds) / BLOCK_SECONDS)

    def merge(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start)
        max_previous_end = F.max(to_wall_clock_seconds(end)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_opens", to_wall_clock_seconds(start) > max_previous_end + seconds
            )
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*keys, "_run")
            .agg(
                F.min(start).alias(start),
                F.max(end).alias(end),
                F.sum(weight).alias(weight),
            )
            .select(key, start, end, weight)
        )

    exploded = intervals.withColumn(
        "_block", explode(sequence(first_block, last_block))
    )
    exploded = exploded.withColumn(
        weight, when(col("_block") == first_block, col(weight)).otherwise(0)
    )
    merged = merge(exploded, key, "_block")
    return union_by_name(
        [
            merged.filter(first_block == last_block),
            merge(merged.filter(first_block != last_block), key),
        ]
    )
