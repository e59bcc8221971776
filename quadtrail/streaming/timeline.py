"""Incrementally update the timeline and the referral report from the activity stream.

Each job snapshots its static inputs on its first batch. Create a new job instance to pick up changes to them.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode

from quadtrail.reports.activities import filter_attributable
from quadtrail.reports.referral import activity_after, referral_anchors
from quadtrail.reports.timeline import (
    UnjoinedTimeline,
    build_timeline,
    timeline_report,
    weighted_records,
)
from quadtrail.sources.stored import AppendedTable, save_table
from quadtrail.streaming.job import StreamJob

_REFERRAL_COUNT_KEYS = ("email", "event_type")


class TimelineJob(StreamJob):
    """Appends each incoming activity, enriched with the cleaned `enrollment` record for its term."""

    def __init__(self, spark: SparkSession, path: str, enrollment: DataFrame):
        super().__init__(spark, path, AppendedTable)
        self.enrollment = enrollment

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to the activities that are eligible for the timeline."""
        return filter_attributable(stream_df).drop("exported_on")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join to enrollment and append. Joining per batch allows hot keys to be detected and salted."""
        self.table.append(
            timeline_report(build_timeline(batch_df, self._stored_enrollment)),
            batch=batch_id,
        )

    @cached_property
    def _stored_enrollment(self) -> DataFrame:
        return save_table(self.enrollment, self.path, "enrollment")


class ReferralCountsJob(StreamJob):
    """Tracks each referred person's active days per event type after their appointment.

    Each row stores its set of days, so repeated days are deduplicated. The calendar bounds the size of the set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        enrollment: DataFrame,
        referrals: DataFrame,
    ):
        super().__init__(spark, path, AppendedTable, combine=_merge_active_days)
        self.enrollment = enrollment
        self.referrals = referrals

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to attributable activities that have an email to join on."""
        return (
            filter_attributable(stream_df)
            .filter("email IS NOT NULL")
            .drop("events_name", "exported_on")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's active days for each referred person, without reading the stored report."""
        activities_df = activity_after(
            UnjoinedTimeline(batch_df, self._stored_records), self._stored_anchors
        )
        active_days_df = activities_df.select(
            *_REFERRAL_COUNT_KEYS, "half_term", array("activity_day").alias("days")
        )
        self.table.append(active_days_df, batch=batch_id)

    def read(self) -> DataFrame:
        """Return one row per email and event type that has activity."""
        return self.table.read().selectExpr(
            *_REFERRAL_COUNT_KEYS,
            "half_term",
            "bigint(size(days)) AS active_days",
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
        )

    @cached_property
    def _stored_records(self) -> DataFrame:
        return save_table(weighted_records(self.enrollment), self.path, "records")

    @cached_property
    def _stored_anchors(self) -> DataFrame:
        return save_table(referral_anchors(self.referrals), self.path, "anchors")


def _merge_active_days(rows: DataFrame) -> DataFrame:
    exploded_df = rows.withColumn("day", explode("days"))
    return exploded_df.groupBy(*_REFERRAL_COUNT_KEYS, "half_term").agg(
        collect_set("day").alias("days")
    )
