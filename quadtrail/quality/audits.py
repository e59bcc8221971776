"""Audits that explain row count differences between the exports and the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, struct

from quadtrail.domain import STUDENT_TERM
from quadtrail.functions.text import normalize_text, null_if_missing
from quadtrail.operators.joins import skew_safe_join
from quadtrail.reports.activities import with_activity_time
from quadtrail.reports.enrollment import key_by_student_term, get_known_student_ids
from quadtrail.reports.referral import completed_referrals
from quadtrail.sources.scratch import keeps_only_result, materialize
from quadtrail.sources.tables import ENROLLMENT_COLUMNS


def classify_activity_join_status(
    activities: DataFrame, snapshots: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Return the join status (`fate`) and pre- and post-join row counts per student, term and activity type.

    Activities are aggregated before the join, so even the most active account has only a few rows per term.
    """
    activity_counts = activities.groupBy(*STUDENT_TERM, "event_type").agg(
        count("*").alias("activity_rows")
    )
    enrollment_counts = (
        key_by_student_term(enrollment)
        .groupBy(*STUDENT_TERM)
        .agg(count("*").alias("records"))
    )
    return (
        activity_counts.join(enrollment_counts, list(STUDENT_TERM), "left")
        .join(
            get_known_student_ids(snapshots).withColumn("known", lit(True)),
            "student_id",
            "left",
        )
        .join(
            enrollment.select("student_id")
            .distinct()
            .withColumn("undergraduate", lit(True)),
            "student_id",
            "left",
        )
        .selectExpr(
            *activity_counts.columns,
            "activity_rows * coalesce(records, 0) AS timeline_rows",
            """CASE WHEN student_id IS NULL THEN 'no_student' WHEN term IS NULL THEN 'bad_date'
                    WHEN known IS NULL THEN 'unknown_student' WHEN undergraduate IS NULL THEN 'never_undergraduate'
                    WHEN records IS NULL THEN 'not_enrolled' WHEN records = 1 THEN 'kept'
                    ELSE 'multiplied' END AS fate""",
        )
    )


def find_dropped_activities(
    raw_activities: DataFrame, join_statuses: DataFrame
) -> DataFrame:
    """Return the raw activities that are dropped from the timeline, with their join status (`fate`)."""
    # Wrap the join keys in structs so that a null student or term is matched null-safely.
    student_key = struct(null_if_missing("student_id").alias("id")).alias("who")
    term_key = struct("term").alias("when")
    dropped_keys = join_statuses.filter("timeline_rows = 0").select(
        "event_type", student_key, term_key, "fate"
    )
    keyed = with_activity_time(raw_activities).select(
        *raw_activities.columns, student_key, term_key
    )
    sample_source = raw_activities.select(student_key)
    return skew_safe_join(
        keyed, dropped_keys, ["event_type", "who", "when"], sample_from=sample_source
    ).drop("who", "when")


def summarize_timeline_loss(join_statuses: DataFrame) -> DataFrame:
    """Count activities, timeline rows and distinct students per activity type and join status."""
    return join_statuses.groupBy("event_type", "fate").agg(
        F.sum("activity_rows").alias("activity_rows"),
        F.sum("timeline_rows").alias("timeline_rows"),
        count_distinct("student_id").alias("students"),
    )


def find_enrollment_conflicts(
    activities: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Find students with multiple records in a term, the columns that differ and the extra timeline rows."""
    column_diff_exprs = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(set(ENROLLMENT_COLUMNS) - {"student_id"})
    )
    conflicts = (
        key_by_student_term(enrollment)
        .groupBy(*STUDENT_TERM)
        .agg(
            count("*").alias("enrollment_rows"),
            expr(f"concat_ws(',', {column_diff_exprs}) AS differing_columns"),
        )
        .filter("enrollment_rows > 1")
    )
    activity_counts = activities.groupBy(*STUDENT_TERM).agg(
        count("*").alias("activities")
    )
    joined = conflicts.join(activity_counts, list(STUDENT_TERM), "left").fillna(
        0, ["activities"]
    )
    return joined.withColumn("surplus_rows", expr("activities * (enrollment_rows - 1)"))


@keeps_only_result
def audit_referral_matches(
    activities: DataFrame,
    student_terms: DataFrame,
    referrals: DataFrame,
    raw_activities: DataFrame | None = None,
) -> DataFrame:
    """Classify how each completed referral email matches the timeline and count the students who share it.

    `match_kind` is `exact`, `folded` (matches after normalizing case and spaces), `off_timeline`
    (appears only in activity outside enrollment) or `unknown`.
    """
    enrolled = student_terms.withColumn("enrolled", lit(True))
    flagged = skew_safe_join(
        activities.filter("email IS NOT NULL"),
        enrolled,
        STUDENT_TERM,
        "left",
        raw_activities,
    )
    email_students = materialize(
        flagged.selectExpr(
            "email", "IF(enrolled, student_id, NULL) AS student_id"
        ).distinct()
    )
    exact_emails = (
        email_students.filter("student_id IS NOT NULL")
        .selectExpr("email", "true AS exact")
        .distinct()
    )
    normalized_emails = email_students.groupBy(
        normalize_text("email").alias("folded")
    ).agg(count_distinct("student_id").alias("students"))

    referral_counts = (
        completed_referrals(referrals)
        .filter("email IS NOT NULL")
        .groupBy("email")
        .count()
    )
    referral_counts = referral_counts.join(exact_emails, "email", "left").withColumn(
        "folded", normalize_text("email")
    )
    return referral_counts.join(normalized_emails, "folded", "left").selectExpr(
        "email",
        "count AS referral_rows",
        """CASE WHEN exact THEN 'exact' WHEN students > 0 THEN 'folded' WHEN students = 0 THEN 'off_timeline'
                ELSE 'unknown' END AS match_kind""",
        "coalesce(students, 0) AS students",
    )
