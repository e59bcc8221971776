"""The latest record for each undergraduate, upserted from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from quadtrail.sources.stored import AppendedTable

CURRENT_COLUMNS = ("college_year", "college_program", "college_major", "gpa", "fg")


class StudentRecords:
    """Stored student records. Merges are idempotent, so a batch can safely be replayed or retried."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendedTable(spark, path, _get_latest_records)

    def merge(self, terms: DataFrame) -> None:
        """Upsert rows from `student_terms`.

        An older term never overwrites a newer one, though it can move `first_term` earlier. A
        redelivered term replaces its previous version.
        """
        next_version = self.table.current().number + 1
        rows = terms.selectExpr(
            "student_id",
            "term AS first_term",
            "term AS last_term",
            f"{next_version} AS arrival",
            *CURRENT_COLUMNS,
        )
        self.table.append(rows)

    def read(self) -> DataFrame:
        """Return each student's first and last term, with the attributes from the last term."""
        return self.table.read().drop("arrival")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("last_term", "arrival", *CURRENT_COLUMNS))
    students = rows.groupBy("student_id").agg(
        F.min("first_term").alias("first_term"), latest.alias("latest")
    )
    return students.select("student_id", "first_term", "latest.*")
