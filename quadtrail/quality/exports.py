"""Ingest, validate and diff the exports in the drop folder."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, explode, expr, lit

from quadtrail.operators.reshape import build_pivot_sums
from quadtrail.reports.activities import with_activity_time
from quadtrail.sources.drop_folder import (
    FIELDS,
    SourceConfig,
    get_latest_exports,
    filter_records_by_exports,
    parse_records,
)

REJECTION_REASONS = ("malformed", "no_student", "bad_date")


class IngestionResult(NamedTuple):
    """The result of ingesting the latest exports."""

    activities: DataFrame
    malformed_records: DataFrame
    rejected_sources: DataFrame


def ingest_latest_exports(
    sources: Sequence[SourceConfig], exports: DataFrame, records: DataFrame
) -> IngestionResult:
    """Load each source's latest export as typed activity rows.

    A source is rejected if it has no file or its latest file is missing a required column. There is
    no fallback to an older file, since that would reintroduce deleted records.
    """
    latest_exports = get_latest_exports(exports)
    valid_exports = latest_exports.filter("size(absent_columns) = 0")
    parsed = parse_records(
        filter_records_by_exports(records, valid_exports), valid_exports
    )
    activities = with_activity_time(parsed.filter("well_formed")).selectExpr(
        "event_type",
        "record_id",
        "file_path",
        "student_id",
        "email",
        "events_name",
        "activity_time",
        "year(activity_time) AS activity_year",
        "month(activity_time) AS activity_month",
    )
    malformed = parsed.filter("NOT well_formed").select(
        "event_type", "record_id", "file_path", "record_text"
    )

    configured_types = lit([source.event_type for source in sources]).cast(
        "array<string>"
    )
    reason_expr = "coalesce(concat('lacks ', array_join(absent_columns, ', ')), 'no file matches') AS reason"
    rejected = (
        exports.sparkSession.range(1)
        .select(explode(configured_types).alias("event_type"))
        .join(latest_exports, "event_type", "left")
        .filter("file_path IS NULL OR size(absent_columns) > 0")
        .selectExpr("event_type", "file_path", reason_expr)
    )
    return IngestionResult(activities, malformed, rejected)


def get_rejected_records(exports: DataFrame, records: DataFrame) -> DataFrame:
    """Return records that fail validation, with their raw text and the first matching reason in `REJECTION_REASONS`."""
    validated = with_activity_time(parse_records(records, exports)).selectExpr(
        "event_type",
        "record_id",
        "file_path",
        "record_text",
        """CASE WHEN NOT well_formed THEN 'malformed' WHEN student_id IS NULL THEN 'no_student'
                WHEN activity_time IS NULL THEN 'bad_date' END AS reason""",
    )
    return validated.filter("reason IS NOT NULL")


def summarize_validation(
    exports: DataFrame, records: DataFrame, rejected_records: DataFrame
) -> DataFrame:
    """Summarize each export: whether it is the latest, its missing columns, and its accepted and rejected counts.

    The accepted count is the total minus `rejected_records`, which avoids reading the record text again.
    """
    files = exports.select(
        "event_type",
        "file_path",
        (
            col("file_path")
            == F.max("file_path").over(Window.partitionBy("event_type"))
        ).alias("is_latest"),
        array_join("absent_columns", ",").alias("absent_columns"),
    )
    totals = records.groupBy("file_path").agg(count("*").alias("record_count"))
    by_reason = rejected_records.groupBy("event_type", "file_path").agg(
        *build_pivot_sums("reason", dict(zip(REJECTION_REASONS, REJECTION_REASONS)))
    )
    summary = (
        files.join(totals, "file_path", "left")
        .join(by_reason, ["event_type", "file_path"], "left")
        .fillna(0)
    )
    return summary.withColumn(
        "accepted", expr(" - ".join(["record_count", *REJECTION_REASONS]))
    )


def diff_latest_snapshots(exports: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct records whose counts differ between each source's two latest exports.

    Records have no stable primary key, so an update appears as a removal and an addition.
    """
    latest_exports = get_latest_exports(exports, 2)
    parsed = parse_records(
        filter_records_by_exports(records, latest_exports),
        latest_exports,
        carry=["recency"],
    ).filter("well_formed")
    counts = parsed.groupBy("event_type", *FIELDS).agg(
        expr("count_if(recency = 2) AS old_count"),
        expr("count_if(recency = 1) AS new_count"),
    )
    change_kind_expr = "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'recounted' END"
    return counts.filter("old_count != new_count").withColumn(
        "change_kind", expr(change_kind_expr)
    )
