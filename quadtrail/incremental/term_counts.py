"""Incrementally maintained activity counts per student, term and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrail.reports.activities import filter_attributable
from quadtrail.sources.stored import AppendedTable

_KEYS = ("student_id", "term", "event_type")


class TermCounts:
    """Stored activity counts. Late-arriving rows update their own term, however old, and merges read no stored rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendedTable(spark, path, _aggregate_counts)

    def merge(self, activities: DataFrame, batch_id: str) -> bool:
        """Merge a batch of parsed activities. Return True if it was new, or False if already applied.

        Counts cannot distinguish a replayed batch from repeated activity, so batches are deduplicated by ID.
        """
        applied_batches = self.table.current().notes.get("deliveries", [])
        if batch_id in applied_batches:
            return False
        rows = filter_attributable(activities).selectExpr(
            *_KEYS,
            "1L AS activity_count",
            "activity_time AS first_time",
            "activity_time AS last_time",
            "exported_on AS last_exported_on",
        )
        self.table.append(rows, deliveries=[*applied_batches, batch_id])
        return True

    def read(self) -> DataFrame:
        """Return the counts aggregated over all merged batches."""
        return self.table.read()


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        F.sum("activity_count").alias("activity_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("last_exported_on").alias("last_exported_on"),
    )
