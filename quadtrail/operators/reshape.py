"""Union DataFrames and reshape counts between wide and long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, expr, lead, sequence

from quadtrail.domain import COUNT_COLUMNS, EVENT_TYPES
from quadtrail.functions.quoting import quote_identifier, quote_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(
    dfs_by_name: Mapping[str, DataFrame], tag_column: str
) -> DataFrame:
    """Union named DataFrames, prepending `tag_column` with the name of each row's source."""
    return union_by_name(
        df.selectExpr(f"{quote_literal(name)} AS {quote_identifier(tag_column)}", "*")
        for name, df in dfs_by_name.items()
    )


def build_pivot_sums(
    category_sql: str, value_to_column: Mapping[str, str], amount_sql: str = "1"
) -> list[Column]:
    """Build conditional sums of `amount_sql` for each listed value of `category_sql`, with 0 for absent values.

    `value_to_column` maps each category value to its output column name. Unlike `pivot`, this needs
    only one shuffle, and the output schema never depends on the data.
    """
    return [
        expr(
            f"sum(IF({category_sql} = {quote_literal(value)}, {amount_sql}, 0)) AS {quote_identifier(name)}"
        )
        for value, name in value_to_column.items()
    ]


def sum_by_event_type(amount_sql: str = "1") -> list[Column]:
    """Build the aggregates for the five count columns of a wide report, one per event type."""
    return build_pivot_sums(
        "event_type", dict(zip(EVENT_TYPES, COUNT_COLUMNS)), amount_sql
    )


def unpivot_event_types(wide_df: DataFrame, prefix: str = "") -> DataFrame:
    """Unpivot the five count columns into `event_type` and `activity_count`, keeping null counts."""
    column_to_event_type = {
        prefix + name: event_type
        for name, event_type in zip(COUNT_COLUMNS, EVENT_TYPES)
    }
    id_columns = [name for name in wide_df.columns if name not in column_to_event_type]
    value_columns = [
        col(name).alias(event_type) for name, event_type in column_to_event_type.items()
    ]
    return wide_df.unpivot(id_columns, value_columns, "event_type", "activity_count")


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Add rows for missing dates between each key's first and last date, with 0 in all measure columns.

    `daily_df` must have one row per key and date, so each window partition is bounded by the date range.
    """
    next_date = lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    measure_columns = [
        name for name in daily_df.columns if name not in (*keys, date_column)
    ]
    return (
        daily_df.withColumn(
            "_until", coalesce(date_sub(next_date, 1), col(date_column))
        )
        .withColumn("_day", explode(sequence(date_column, "_until")))
        .selectExpr(
            *keys,
            f"_day AS {date_column}",
            *(
                f"IF(_day = {date_column}, {name}, 0) AS {name}"
                for name in measure_columns
            ),
        )
    )
