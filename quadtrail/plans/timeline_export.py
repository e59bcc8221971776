"""Export the timeline as CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from quadtrail.campus import Campus
from quadtrail.operators.sizing import tasks_sized_for
from quadtrail.reports.timeline import in_reading_order, timeline_report
from quadtrail.sources.scratch import materialize, temporary_tables
from quadtrail.sources.stored import save_csv


def with_row_position(csv_df: DataFrame) -> DataFrame:
    """Add a 1-based `row_position` to a CSV output, ordered by file name and then by position in the file.

    Each file is read by a single task, which assigns consecutive IDs to its rows, so only a per-file
    offset is needed and the rows are not shuffled.
    """
    indexed = csv_df.withColumns(
        {"_file": col("_metadata.file_name"), "_line": monotonically_increasing_id()}
    )
    # Materialize the IDs because a second scan might assign the files to different tasks.
    indexed = materialize(indexed)
    file_stats = indexed.groupBy("_file").agg(
        count("*").alias("rows"), F.max("_line").alias("last_line")
    )
    offsets = file_stats.select(
        "_file",
        (F.sum("rows").over(Window.orderBy("_file")) - col("last_line")).alias(
            "_offset"
        ),
    )
    numbered = indexed.join(broadcast(offsets), "_file").withColumn(
        "row_position", expr("_line + _offset")
    )
    return numbered.drop("_file", "_line", "_offset")


def timeline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the timeline as unordered CSV, avoiding a sort, and return the data read back from the output."""
    return save_csv(
        timeline_report(Campus(spark, data_dir).timeline),
        output_dir,
        "unsorted_timeline",
    )


def sorted_timeline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the timeline as CSV sorted by student and time, and return an index of the rows read back."""
    campus = Campus(spark, data_dir)
    with temporary_tables(spark), tasks_sized_for(campus.delivered, campus.enrollment):
        # Materialize the join first: a global sort reads its input twice, once to sample range boundaries.
        timeline = materialize(campus.timeline)
        csv_df = save_csv(in_reading_order(timeline), output_dir, "sorted_timeline")
    index = csv_df.select("student_id", "day_key", "event_type")
    return with_row_position(index).select("row_position", *index.columns)
