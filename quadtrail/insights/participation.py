"""Career services participation, non-engagement and retention by term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    struct,
    try_divide,
)

from quadtrail.domain import COUNT_COLUMNS, STUDENT_TERM
from quadtrail.functions.terms import FALL, term_code, term_index, same_term_next_year
from quadtrail.functions.times import to_wall_clock_seconds
from quadtrail.operators.reshape import sum_by_event_type
from quadtrail.reports.activities import filter_attributable
from quadtrail.sources.scratch import keeps_only_result, materialize

DEMOGRAPHIC_COLUMNS = ("gender", "honors_college", "athlete_status", "urm_status", "fg")


@keeps_only_result
def compute_term_engagement(activities: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute activity counts for every row of `terms`, with 0 for inactive students.

    Terms with no activity from any student are excluded because their data has not been exported.
    """
    # A term has fewer than 128 days, so two 64-bit masks (even and odd days) can track the
    # distinct active days without an extra shuffle.
    day_of_year = "dayofyear(activity_time)"
    masks = [
        f"bit_or(IF({day_of_year} % 2 = {parity}, shiftleft(1L, int({day_of_year} / 2) % 64), 0L))"
        for parity in (0, 1)
    ]
    active_days = expr(" + ".join(f"bit_count({mask})" for mask in masks)).cast("long")
    counts = materialize(
        activities.filter("term IS NOT NULL")
        .groupBy(*STUDENT_TERM)
        .agg(
            *sum_by_event_type(),
            count("*").alias("activities"),
            active_days.alias("active_days"),
        )
    )
    # Parseable timestamps span two centuries, so there are at most 600 terms to broadcast.
    exported_terms = terms.join(
        broadcast(counts.select("term").distinct()), "term", "left_semi"
    ).select(*terms.columns)
    return exported_terms.join(counts, list(STUDENT_TERM), "left").fillna(0)


def build_participation_cube(engagement: DataFrame) -> DataFrame:
    """Count enrolled and engaged students for every combination of term, program and class year.

    A student has one row per term, so cells within a term simply count rows. Cells that span terms
    are pre-aggregated to one row per student, which turns their distinct counts into plain sums too.
    """
    dimensions = ("term", "college_program", "college_year")
    subsets = [
        [],
        ["college_program"],
        ["college_year"],
        ["college_program", "college_year"],
    ]
    grouping_labels_sql = ", ".join(
        f"IF(grouping({dim}) = 0, '{dim}', NULL)" for dim in dimensions
    )
    partial_aggregates = engagement.groupingSets(
        [
            [base_key, *subset]
            for base_key in ("term", "student_id")
            for subset in subsets
        ],
        "student_id",
        *dimensions,
    ).agg(
        expr(f"concat_ws(',', {grouping_labels_sql}) AS subset"),
        expr("IF(grouping(term) = 0, count(*), 1) AS enrolled"),
        expr(
            "IF(grouping(term) = 0, count_if(activities > 0), int(sum(activities) > 0)) AS engaged"
        ),
        expr("sum(activities) AS activities"),
    )
    cube = partial_aggregates.groupBy(
        expr("IF(subset = '', 'all', subset) AS grouped_by"), *dimensions
    )
    cube = cube.agg(
        *(F.sum(name).alias(name) for name in ("enrolled", "engaged", "activities"))
    )
    return cube.withColumn("participation_rate", expr("engaged / enrolled"))


def compute_participation_gaps(engagement: DataFrame) -> DataFrame:
    """Compare each demographic group's share of students with non-login activity to all other students', per term."""
    group_counts = (
        engagement.withColumn("is_served", expr("activities > logins"))
        .unpivot(
            ["term", "is_served"], list(DEMOGRAPHIC_COLUMNS), "trait", "trait_value"
        )
        .groupBy("term", "trait", "trait_value")
        .agg(count("*").alias("enrolled"), count_if("is_served").alias("served"))
    )
    trait_window = Window.partitionBy("term", "trait")
    other_counts = {
        name: F.sum(name).over(trait_window) - col(name)
        for name in ("served", "enrolled")
    }
    return group_counts.withColumns(
        {
            "served_rate": expr("served / enrolled"),
            "others_rate": try_divide(other_counts["served"], other_counts["enrolled"]),
        }
    )


def compute_persistence(engagement: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute fall-to-fall re-enrollment rates for non-seniors, by the number of service types used."""
    fall_enrollments = terms.filter(term_code("term") == FALL).selectExpr(
        "student_id", "term AS next_fall", "true AS is_back"
    )
    types_used = expr(" + ".join(f"int({name} > 0)" for name in COUNT_COLUMNS))
    group_counts = (
        engagement.filter(
            (term_code("term") == FALL) & (col("college_year") != "Senior")
        )
        .withColumn("next_fall", same_term_next_year("term"))
        .join(fall_enrollments, ["student_id", "next_fall"], "left")
        .groupBy("next_fall", "term", "college_year", types_used.alias("types_used"))
        .agg(count("*").alias("students"), count("is_back").alias("returned"))
    )
    observed = group_counts.join(
        fall_enrollments.select("next_fall").distinct(), "next_fall", "left_semi"
    ).drop("next_fall")
    return observed.withColumn("return_rate", expr("returned / students"))


def compute_retention(engagement: DataFrame) -> DataFrame:
    """Group students into cohorts by first active term and count those enrolled and active in each later term."""
    first_active_term = F.min(expr("IF(activities > 0, term, NULL)")).over(
        Window.partitionBy("student_id")
    )
    cohort_counts = (
        engagement.withColumn("first_term", first_active_term)
        .filter("term >= first_term")
        .groupBy(
            "first_term",
            (term_index("term") - term_index("first_term")).alias("terms_later"),
        )
        .agg(count("*").alias("enrolled"), expr("count_if(activities > 0) AS active"))
    )
    # The whole cohort is enrolled in its first term, so the maximum enrollment is the cohort size.
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("enrolled").over(Window.partitionBy("first_term"))
    )
    return with_cohort_size.selectExpr(
        "first_term",
        "terms_later",
        "cohort_size",
        "enrolled",
        "active",
        "active / enrolled AS active_rate",
    )


def find_unengaged_students(engagement: DataFrame, activities: DataFrame) -> DataFrame:
    """Return an outreach list of undergraduates inactive in the latest term, with their last activity and email."""
    latest_term = engagement.agg(F.max("term")).scalar()
    student_window = Window.partitionBy("student_id")
    inactive_students = (
        engagement.withColumn(
            "last_active",
            F.max(expr("IF(activities > 0, term, '')")).over(student_window),
        )
        .withColumn(
            "idle_terms", count_if(expr("term > last_active")).over(student_window)
        )
        .filter((col("term") == latest_term) & (col("activities") == 0))
        .select("student_id", "term", "college_year", "college_program", "idle_terms")
    )
    last_contacts = (
        filter_attributable(activities)
        .groupBy("student_id", "event_type", "email")
        .agg(F.max("activity_time").alias("last_time"))
        .withColumn("age", -to_wall_clock_seconds("last_time"))
        .groupBy("student_id")
        .agg(
            expr("max(last_time) AS last_time"),
            expr("min(struct(age, event_type)).event_type AS last_type"),
            expr(
                "min(IF(email IS NULL, NULL, struct(age, email))).email AS last_email"
            ),
        )
    )
    return inactive_students.join(last_contacts, "student_id", "left")


def build_major_history(terms: DataFrame) -> DataFrame:
    """Build each student's program and major history. Windows sort at most three rows per student per year."""
    term_window = Window.partitionBy("student_id").orderBy("term")
    program_major = struct("college_program", "college_major")
    periods = (
        terms.withColumn(
            "changed", ~program_major.eqNullSafe(lag(program_major).over(term_window))
        )
        .withColumn("spell_no", count_if("changed").over(term_window).cast("int"))
        .groupBy("student_id", "spell_no", "college_program", "college_major")
        .agg(
            F.min("term").alias("first_term"),
            F.max("term").alias("last_term"),
            count("*").alias("terms_enrolled"),
        )
    )
    period_window = Window.partitionBy("student_id").orderBy("spell_no")
    return periods.withColumn("next_term", lead("first_term").over(period_window))
