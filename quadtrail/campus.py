"""Access to a directory of input tables and the derived tables shared by most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quadtrail.domain import ACTIVITY_TABLES, EVENT_TYPES
from quadtrail.insights.participation import compute_term_engagement
from quadtrail.quality.repairs import with_signin_sheets
from quadtrail.reports import cohort, outcome
from quadtrail.reports.activities import (
    union_exports,
    parse_activities,
    undated_activities,
)
from quadtrail.reports.enrollment import clean_enrollment, student_terms
from quadtrail.reports.timeline import (
    UnjoinedTimeline,
    build_timeline,
    enrolled_activities,
    weighted_records,
)
from quadtrail.sources.drop_folder import SourceConfig, list_exports, read_sources
from quadtrail.sources.tables import read_table


class Campus:
    """Lazily loads the Parquet tables in `data_dir`, so a job requires only the tables it uses."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        event_types: Sequence[str] = EVENT_TYPES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.event_types = event_types

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def delivered(self) -> DataFrame:
        """The union of all raw activity tables, tagged with `event_type`."""
        return union_exports(
            {
                event_type: self.table(ACTIVITY_TABLES[event_type])
                for event_type in self.event_types
            }
        )

    @cached_property
    def delivered_and_typed_in(self) -> DataFrame:
        """All raw activities, plus sign-in sheet rows for the same event types."""
        sheets = self.table("signin_sheets")
        return with_signin_sheets(
            self.delivered, sheets.filter(sheets.event_type.isin(*self.event_types))
        )

    @cached_property
    def undated_activities(self) -> DataFrame:
        """All activities, with missing values converted to null and dates left unparsed."""
        return undated_activities(self.delivered)

    @cached_property
    def activities(self) -> DataFrame:
        """All activities, parsed into typed columns."""
        return parse_activities(self.delivered)

    @cached_property
    def enrollment(self) -> DataFrame:
        """Cleaned undergraduate enrollment records."""
        return clean_enrollment(self.table("enrollment"))

    @cached_property
    def attendance(self) -> DataFrame:
        """Presentation attendance records that have a student ID and a date."""
        return cohort.parse_attendance_dates(self.table("presentations"))

    @cached_property
    def cohorts(self) -> DataFrame:
        """Presentation attendees and the freshman control group."""
        return cohort.assign_cohorts(self.attendance, self.enrollment)

    @cached_property
    def roster(self) -> DataFrame:
        """One row per undergraduate who reported an outcome."""
        return outcome.build_outcome_roster(self.table("outcome_survey"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """The outcome report in wide format."""
        return outcome.build_outcome_wide(
            self.weighted_timeline(*outcome.TIMELINE_ATTRIBUTES),
            self.table("outcome_survey"),
        )

    @cached_property
    def sources(self) -> list[SourceConfig]:
        """The configuration of each source that writes to the drop folder."""
        return read_sources(self.table("source_config"))

    @cached_property
    def exports(self) -> DataFrame:
        """The export files in the drop folder, by source."""
        return list_exports(self.sources, self.table("export_files"))

    @cached_property
    def timeline(self) -> DataFrame:
        """The full timeline, including the time of day."""
        return build_timeline(self.activities, self.enrollment, self.delivered)

    def weighted_timeline(self, *columns: str) -> UnjoinedTimeline:
        """Return a weighted timeline for aggregation, with the given enrollment columns."""
        return UnjoinedTimeline(
            self.activities, weighted_records(self.enrollment, columns), self.delivered
        )

    def unweighted_timeline(self) -> UnjoinedTimeline:
        """Return a timeline in which each activity of an enrolled undergraduate has weight 1."""
        records = self.student_terms().selectExpr("*", "1L AS row_weight")
        return UnjoinedTimeline(self.activities, records, self.delivered)

    def student_terms(self, *columns: str) -> DataFrame:
        """Return one record per undergraduate and term, with the given enrollment columns."""
        return student_terms(self.enrollment, columns)

    def enrolled_activities(self, *columns: str) -> DataFrame:
        """Return one row per activity of an enrolled undergraduate, with the given enrollment columns."""
        return enrolled_activities(
            self.activities, self.student_terms(*columns), self.delivered
        )

    def engagement(self, *columns: str) -> DataFrame:
        """Return activity counts per undergraduate and enrolled term, with the given enrollment columns."""
        return compute_term_engagement(self.activities, self.student_terms(*columns))
