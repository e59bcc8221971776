"""Streaming job that tracks which advising appointments are followed by a job application."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.operators.sequences import count_following_events
from quadtrail.reports.activities import filter_attributable
from quadtrail.sources.scratch import materialize
from quadtrail.sources.stored import AppendedTable
from quadtrail.streaming.job import (
    StreamJob,
    is_batch_applied,
    to_quarter_index,
    get_affected_quarters,
)

_EVENT_KEYS = ("student_id", "activity_time")


class FollowupsJob(StreamJob):
    """Matches appointments to applications, regardless of arrival order.

    A stream-stream join would be quadratic for highly active students and, without a watermark,
    would never emit an unmatched appointment. Instead, both sides are stored partitioned by calendar
    quarter, and each batch reads and recomputes only the time ranges its rows can affect.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = timedelta(days=14)
    ):
        super().__init__(
            spark, path, AppendedTable, combine=_get_max_counts, partition_by="quarter"
        )
        self.applications = AppendedTable(
            spark, f"{path}/applications", _deduplicate_events, "quarter"
        )
        self.horizon = horizon

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the event type, student ID and timestamp of attributable appointments and applications."""
        events_df = filter_attributable(stream_df).filter(
            "event_type IN ('Appointments', 'Applications')"
        )
        return events_df.select("event_type", *_EVENT_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's applications, then upsert counts for appointments that are new or have gained applications."""
        events_df = materialize(batch_df.distinct())
        range_start = col("activity_time") - self.horizon
        range_end = col("activity_time") + self.horizon
        partition_filter = col("quarter").isin(
            get_affected_quarters(events_df, range_start, range_end)
        )
        time_ranges_df = events_df.groupBy("student_id").agg(
            F.min(range_start).alias("since"), F.max(range_end).alias("until")
        )

        def filter_to_affected_ranges(rows: DataFrame) -> DataFrame:
            joined_df = skew_safe_join(
                rows.filter(partition_filter), time_ranges_df, ["student_id"]
            )
            return joined_df.filter("activity_time BETWEEN since AND until").select(
                *rows.columns
            )

        if not is_batch_applied(self.applications, batch_id):
            self.applications.append(
                events_df.filter("event_type = 'Applications'"), batch=batch_id
            )
        applications_df = self.applications.read(filter_to_affected_ranges)
        appointments_df = events_df.filter("event_type = 'Appointments'").select(
            *_EVENT_KEYS
        )
        if not self.table.current().number:
            self.table.append(
                count_following_events(
                    appointments_df, applications_df, *_EVENT_KEYS, self.horizon
                ),
                batch=batch_id,
            )
            return

        # An appointment unaffected by this batch may be undercounted here, in which case it keeps its stored count.
        stored_df = materialize(
            self.table.read(filter_to_affected_ranges).selectExpr(
                *_EVENT_KEYS, "following AS before"
            )
        )
        appointments_df = union_by_name(
            [appointments_df, stored_df.select(*_EVENT_KEYS)]
        ).distinct()
        counts_df = count_following_events(
            appointments_df, applications_df, *_EVENT_KEYS, self.horizon
        )
        changed_df = counts_df.join(stored_df, list(_EVENT_KEYS), "left").filter(
            "before IS NULL OR following > before"
        )
        self.table.append(changed_df, batch=batch_id)

    def read(self) -> DataFrame:
        """Return one row per student and appointment time."""
        counts_df = self.table.read().select(
            *_EVENT_KEYS, "following", "first_following"
        )
        return counts_df.toDF(
            "student_id", "appointment_time", "applications", "first_application_time"
        )


def _deduplicate_events(rows: DataFrame) -> DataFrame:
    return (
        rows.select(*_EVENT_KEYS)
        .distinct()
        .withColumn("quarter", to_quarter_index("activity_time"))
    )


def _get_max_counts(rows: DataFrame) -> DataFrame:
    """Return each appointment's maximum count, which is its current count because applications are append-only."""
    aggregations = (
        F.max("following").alias("following"),
        F.min("first_following").alias("first_following"),
    )
    return (
        rows.groupBy(*_EVENT_KEYS)
        .agg(*aggregations)
        .withColumn("quarter", to_quarter_index("activity_time"))
    )
