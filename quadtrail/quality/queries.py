"""Entry points for ingestion, audit and data cleaning jobs that run on a directory of input tables.

Jobs that accept `output_dir` write their auxiliary tables there, or to scratch space if it is omitted.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from quadtrail.campus import Campus
from quadtrail.quality import audits, event_series, exports, identities, profiles
from quadtrail.sources.drop_folder import (
    get_latest_exports,
    filter_records_by_exports,
    parse_records,
)
from quadtrail.sources.tables import INPUT_SCHEMAS

log = logging.getLogger(__name__)


def export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all dated exports with canonical column names."""
    campus = Campus(spark, data_dir)
    return parse_records(campus.table("export_records"), campus.exports).drop(
        "record_text"
    )


def latest_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each source's latest export with canonical column names."""
    campus = Campus(spark, data_dir)
    latest_exports = get_latest_exports(campus.exports)
    return parse_records(
        filter_records_by_exports(campus.table("export_records"), latest_exports),
        latest_exports,
    ).drop("record_text")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or updated between each source's two latest exports."""
    campus = Campus(spark, data_dir)
    return exports.diff_latest_snapshots(campus.exports, campus.table("export_records"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing-value tokens, padding and cardinality for every string column of the nine inputs."""
    campus = Campus(spark, data_dir)
    return profiles.profile_missing_values(
        {name: campus.table(name) for name in INPUT_SCHEMAS}
    )


def date_form_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats used by each export and the number of unparseable dates."""
    return profiles.profile_date_formats(Campus(spark, data_dir).delivered)


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving activities to help decide when a term's figures are final."""
    return profiles.profile_late_deliveries(Campus(spark, data_dir).activities)


def daily_volume_anomalies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag days on which a feed had no records or a spike in volume."""
    return profiles.detect_daily_volume_anomalies(
        Campus(spark, data_dir).activities, **options
    )


def enrollment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple enrollment records in a term and count the extra timeline rows they cause."""
    campus = Campus(spark, data_dir)
    return audits.find_enrollment_conflicts(campus.activities, campus.enrollment)


def referral_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which manually entered referral emails fail to match the timeline, and why."""
    campus = Campus(spark, data_dir)
    referrals = campus.table("referrals")
    return audits.audit_referral_matches(
        campus.activities, campus.student_terms(), referrals, campus.delivered
    )


def identity_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster student IDs by shared email addresses."""
    return identities.cluster_student_ids(
        Campus(spark, data_dir).undated_activities, **options
    )


def event_name_grouping(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map every spelling of an event title to its series."""
    return event_series.group_event_names(
        Campus(spark, data_dir, ["Events"]).activities, **options
    )
