"""Sessionize logins so that bursts and automated accounts don't inflate engagement."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from quadtrail.functions.times import to_wall_clock_seconds
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.operators.sequences import merge_intervals
from quadtrail.operators.sizing import task_count, tasks_sized_for
from quadtrail.reports.activities import filter_attributable
from quadtrail.sources.scratch import materialize
from quadtrail.sources.stored import AppendedTable
from quadtrail.streaming.job import StreamJob, to_quarter_index, get_affected_quarters

_SESSION_KEYS = ("student_id", "session_start", "session_end")

# Partition value for the few sessions that span a quarter boundary.
_CROSS_QUARTER_PARTITION = 0


class LoginSessionsJob(StreamJob):
    """Maintains one row per session. A login more than `gap` after the student's previous one starts a new session.

    Spark's `session_window` has to drop data that arrives behind the watermark. This job uses the
    stored sessions as its state, so an arbitrarily late login can extend a session or merge two.
    Each batch reads only the quarter partitions that its logins affect.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(
            spark,
            path,
            AppendedTable,
            combine=_apply_session_retractions,
            partition_by="quarter",
        )
        self.gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the student ID and timestamp of each attributable login."""
        return (
            filter_attributable(stream_df)
            .filter("event_type = 'Logins'")
            .select("student_id", "activity_time")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch with the stored sessions within `gap` of it, replacing those that change."""
        # Materialize first, because the batch size is unknown until it is written.
        logins_df = materialize(batch_df)
        with tasks_sized_for(logins_df):
            self._merge(logins_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self.table.read().drop("quarter")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Logins in the same gap-sized time bucket always share a session, so pre-aggregate them before the shuffle.
        time_bucket = floor(
            to_wall_clock_seconds("activity_time")
            / max(int(self.gap.total_seconds()), 1)
        )
        intervals_df = batch_df.groupBy("student_id", time_bucket.alias("slot")).agg(
            F.min("activity_time").alias("session_start"),
            F.max("activity_time").alias("session_end"),
            count("*").alias("logins"),
        )
        if not self.table.current().number:
            self.table.append(self._sessions(intervals_df), batch=batch_id)
            return

        intervals_df = materialize(intervals_df.drop("slot"))
        existing_df = self._within_reach(intervals_df)
        retractions_df = existing_df.withColumn("logins", -col("logins"))
        with tasks_sized_for(existing_df, intervals_df):
            self.table.append(
                union_by_name(
                    [
                        retractions_df,
                        self._sessions(union_by_name([existing_df, intervals_df])),
                    ]
                ),
                batch=batch_id,
            )

    def _within_reach(self, intervals_df: DataFrame) -> DataFrame:
        lower_bound = col("session_start") - self.gap
        upper_bound = col("session_end") + self.gap
        partition_filter = col("quarter").isin(
            _CROSS_QUARTER_PARTITION,
            *get_affected_quarters(intervals_df, lower_bound, upper_bound)
        )
        bounds_df = intervals_df.groupBy("student_id").agg(
            F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
        )

        def filter_overlapping(rows: DataFrame) -> DataFrame:
            candidates_df = skew_safe_join(
                rows.filter(partition_filter), bounds_df, ["student_id"]
            )
            return candidates_df.filter(
                "session_end >= since AND session_start <= until"
            ).select(*rows.columns)

        with tasks_sized_for(self.table.read(), intervals_df):
            return materialize(self.table.read(filter_overlapping))

    def _sessions(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(intervals_df, *_SESSION_KEYS, "logins", self.gap)


def _apply_session_retractions(rows: DataFrame) -> DataFrame:
    """Return the current sessions by summing logins. A retraction is a copy of a session with `logins` negated."""
    start_quarter = to_quarter_index("session_start")
    end_quarter = to_quarter_index("session_end")
    # Repartition explicitly: partial aggregation gains little with so few rows per session,
    # and readers run this shuffle with their own Spark config.
    rows = rows.repartition(task_count(rows), *_SESSION_KEYS)
    sessions_df = (
        rows.groupBy(*_SESSION_KEYS)
        .agg(F.sum("logins").alias("logins"))
        .filter("logins != 0")
    )
    return sessions_df.withColumn(
        "quarter",
        when(start_quarter == end_quarter, start_quarter).otherwise(
            _CROSS_QUARTER_PARTITION
        ),
    )
