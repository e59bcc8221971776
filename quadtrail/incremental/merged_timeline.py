"""A stored timeline updated incrementally from the current term's cumulative exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quadtrail.operators.reshape import union_by_name
from quadtrail.reports.activities import with_activity_time
from quadtrail.reports.timeline import build_timeline, timeline_report
from quadtrail.sources.drop_folder import get_latest_exports, parse_records
from quadtrail.sources.stored import StoredTable


class MergedTimeline:
    """A timeline made of write-once history plus the rows from each source's latest export.

    A merge writes only the rows of the new exports and updates each source's pointer to them. History
    is never read or rewritten, and superseded rows are removed from the table in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def load_history(self, timeline: DataFrame) -> None:
        """Store the timeline as history. Does nothing if history is already loaded."""
        if not self.table.current().number:
            self.table.replace(
                timeline_report(timeline).withColumn("origin", lit("history")),
                sources={},
            )

    def positions(self) -> dict[str, str]:
        """Return the path of the most recently merged export for each source."""
        return {
            source: state["file_path"]
            for source, state in self.table.current().notes["sources"].items()
        }

    def merge(
        self, new_exports: DataFrame, records: DataFrame, enrollment: DataFrame
    ) -> None:
        """Merge newly arrived exports, given as rows from `list_exports`.

        Files are skipped if they lack a required column or their path sorts before the source's current export.
        """
        latest_exports = get_latest_exports(
            new_exports.filter("size(absent_columns) = 0")
        )
        current_paths = self.positions()
        candidate_paths = dict(
            latest_exports.select("event_type", "file_path").collect()
        )
        paths_to_merge = {
            source: path
            for source, path in candidate_paths.items()
            if path >= current_paths.get(source, "")
        }
        if not paths_to_merge:
            return

        new_records = records.filter(col("file_path").isin(*paths_to_merge.values()))
        parsed_records = parse_records(
            new_records, latest_exports.filter(col("event_type").isin(*paths_to_merge))
        )
        rows = timeline_report(
            build_timeline(with_activity_time(parsed_records), enrollment)
        )
        rows = rows.withColumn("origin", lit("export"))
        folder = self.table.stage(rows)

        version = self.table.current()
        updated_sources = {
            source: {"file_path": path, "folder": folder}
            for source, path in paths_to_merge.items()
        }
        sources = version.notes["sources"] | updated_sources
        active_folders = sorted({state["folder"] for state in sources.values()})
        self.table.publish(
            [version.folders[0], *active_folders], rows.schema, sources=sources
        )

    def read(self) -> DataFrame:
        """Return the current timeline, including each row's `origin`."""
        version = self.table.current()
        schema = StructType.fromJson(version.schema)
        history_folder, *export_folders = version.folders
        parts = [self.table.read_folders([history_folder], schema)]
        for folder in export_folders:
            active_sources = [
                source
                for source, state in version.notes["sources"].items()
                if state["folder"] == folder
            ]
            parts.append(
                self.table.read_folders([folder], schema).filter(
                    col("event_type").isin(active_sources)
                )
            )
        return union_by_name(parts)
