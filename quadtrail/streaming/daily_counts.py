"""Streaming daily counts from the activity stream and the drop folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from quadtrail.functions.times import to_calendar_date
from quadtrail.operators.reshape import union_by_name
from quadtrail.operators.sizing import tasks_sized_for
from quadtrail.reports.activities import filter_attributable, with_activity_time
from quadtrail.sources.drop_folder import parse_records
from quadtrail.sources.scratch import materialize
from quadtrail.sources.stored import AppendedTable, StoredTable
from quadtrail.streaming.job import (
    StreamJob,
    is_batch_applied,
    to_quarter_index,
    get_affected_quarters,
)

_DAILY_COUNT_KEYS = ("activity_day", "event_type")


class DailyActivityJob(StreamJob):
    """Maintains exact distinct counts of activities and students per day and event type, ignoring redelivered rows.

    Deduplicated activities are stored alongside the counts, partitioned by quarter, and each batch
    recomputes only the days it contains. This costs one scan and shuffle, whereas Spark's state
    store would read and write two keys per row, and it makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = AppendedTable(
            spark, f"{path}/activities", lambda df: df.distinct(), "quarter"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the deduplication key columns of attributable activities."""
        if self.table.current().number and not self.seen.current().number:
            raise FileNotFoundError(
                f"the activities behind the counts at {self.path} are not stored; use a new path"
            )
        return filter_attributable(stream_df).select(
            "event_type", "student_id", "activity_time", "events_name"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's activities and recompute the counts for the affected days."""
        batch_df = materialize(
            batch_df.withColumn("activity_day", to_calendar_date("activity_time"))
        )
        if not is_batch_applied(self.seen, batch_id):
            with tasks_sized_for(batch_df):
                self.seen.append(
                    batch_df.withColumn("quarter", to_quarter_index("activity_day")),
                    batch=batch_id,
                )

        # The number of distinct days is bounded by the calendar, so this is safe to broadcast.
        affected_days_df = materialize(batch_df.select(*_DAILY_COUNT_KEYS).distinct())
        partition_filter = col("quarter").isin(
            get_affected_quarters(
                affected_days_df, col("activity_day"), col("activity_day")
            )
        )

        def filter_to_affected_days(df: DataFrame) -> DataFrame:
            filtered_df = df.filter(partition_filter).join(
                broadcast(affected_days_df), list(_DAILY_COUNT_KEYS), "left_semi"
            )
            return filtered_df.repartition(*_DAILY_COUNT_KEYS, "student_id")

        student_counts_df = (
            self.seen.read(filter_to_affected_days)
            .groupBy(*_DAILY_COUNT_KEYS, "student_id")
            .count()
        )
        counts = student_counts_df.groupBy(*_DAILY_COUNT_KEYS)
        counts = counts.agg(
            F.sum("count").alias("activities"), count("*").alias("students")
        )
        if self.table.current().number:
            counts = union_by_name(
                [
                    counts,
                    self.table.read().join(
                        broadcast(affected_days_df),
                        list(_DAILY_COUNT_KEYS),
                        "left_anti",
                    ),
                ]
            )
        with tasks_sized_for(counts):
            self.table.replace(counts, batch=batch_id)


class ExportCountsJob(StreamJob):
    """Maintains daily counts from each source's latest export (by file path) among the records seen so far."""

    def __init__(self, spark: SparkSession, path: str, exports_df: DataFrame):
        super().__init__(spark, path)
        self.exports = exports_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Pass all records through, since even a malformed record shows that its file has arrived."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's counts and keep each source's latest file. Invalid records are counted under a null day."""
        records_df = with_activity_time(parse_records(batch_df, self.exports))
        activity_day = when(
            col("student_id").isNotNull(), to_calendar_date("activity_time")
        )
        increments_df = records_df.select(
            "event_type",
            activity_day.alias("activity_day"),
            "file_path",
            expr("1L AS activities"),
        )
        counts = _union_with_stored(self.table, increments_df).groupBy(
            "event_type", "activity_day", "file_path"
        )
        counts = counts.agg(F.sum("activities").alias("activities"))
        with_latest_path_df = counts.withColumn(
            "current", F.max("file_path").over(Window.partitionBy("event_type"))
        )
        self.table.replace(
            with_latest_path_df.filter("file_path = current").drop("current"),
            batch=batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per source and day with valid records."""
        return self.table.read().filter("activity_day IS NOT NULL")


def _union_with_stored(table: StoredTable, increments_df: DataFrame) -> DataFrame:
    """Union new rows with any stored rows. At one row per source and day, a rewrite is cheaper than change tracking."""
    return (
        union_by_name([table.read(), increments_df])
        if table.current().number
        else increments_df
    )
