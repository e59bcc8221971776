"""Graduate outcome analyses: survey response rates, success rates and their association with engagement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from quadtrail.functions.quoting import quote_literal
from quadtrail.functions.terms import term_year
from quadtrail.functions.text import is_positive_count
from quadtrail.operators.ranking import last_per_key
from quadtrail.operators.reshape import unpivot_event_types
from quadtrail.reports.outcome import TOTAL_COLUMNS

# Minimum activity count for each engagement band above "none".
ENGAGEMENT_BANDS = {"low": 1, "medium": 3, "high": 10}


def roll_up_outcome_rates(roster: DataFrame) -> DataFrame:
    """Roll up success and internship metrics by year, program and major. `depth` counts the grouped columns."""
    dimensions = ("survey_year", "college_program", "college_major")
    rollup_df = roster.rollup(*dimensions).agg(
        expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
        expr("count(*) AS respondents"),
        expr("count(outcome) AS known_outcomes"),
        expr("count_if(outcome = '1') AS successes"),
        expr("try_divide(count_if(outcome = '1'), count(outcome)) AS success_rate"),
        count_if(is_positive_count("internships")).alias("with_internship"),
    )
    return rollup_df.selectExpr("depth", "* EXCEPT (depth)")


def compute_success_by_engagement(
    long_df: DataFrame, bands: Mapping[str, int] = ENGAGEMENT_BANDS
) -> DataFrame:
    """Compute the success rate per event type, class year and engagement band, and its lift over no activity."""
    bands_descending = sorted(bands, key=bands.get, reverse=True)
    when_clauses = " ".join(
        f"WHEN activity_count >= {bands[name]} THEN {quote_literal(name)}"
        for name in bands_descending
    )
    rates = (
        long_df.filter("outcome IS NOT NULL")
        .groupBy(
            "event_type",
            "college_year",
            expr(f"CASE {when_clauses} ELSE 'none' END AS band"),
        )
        .agg(
            count("*").alias("respondents"),
            expr("count_if(outcome = '1') AS successes"),
        )
        .withColumn("success_rate", expr("successes / respondents"))
    )
    group_window = Window.partitionBy("event_type", "college_year")
    baseline_rate = F.max(expr("IF(band = 'none', success_rate, NULL)")).over(
        group_window
    )
    return rates.withColumn("lift", try_divide("success_rate", baseline_rate))


def compute_rank_correlations(wide_df: DataFrame) -> DataFrame:
    """Compute exact median totals by outcome and Spearman's correlation with success, per program and event type.

    Ranks and medians come from a histogram of the totals. The number of distinct totals grows only
    with the square root of the activity count, so even the largest program's window partition stays small.
    """
    group_keys = ("college_program", "event_type")
    known_outcomes = wide_df.filter("outcome IS NOT NULL").select(
        "college_program", "outcome", *TOTAL_COLUMNS
    )
    histogram = (
        unpivot_event_types(known_outcomes, prefix="total_")
        .groupBy(*group_keys, "activity_count")
        .agg(
            expr("count_if(outcome = '1') AS success"),
            expr("count_if(outcome = '0') AS other"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    for label in ("success", "other"):
        running_total = F.sum(label).over(group_window.orderBy("activity_count"))
        histogram = histogram.withColumns(
            {
                f"{label}_so_far": running_total,
                f"{label}_all": F.sum(label).over(group_window),
            }
        )
    # The average rank of tied totals minus the overall mean rank.
    centered_rank = expr(
        "success_so_far + other_so_far - (success + other + success_all + other_all) / 2"
    )

    def build_median_sql(label: str) -> str:
        lower, upper = (
            f"min(activity_count) FILTER (WHERE 2 * {label}_so_far {op} {label}_all)"
            for op in (">=", ">")
        )
        return f"({lower} + {upper}) / 2 AS median_{label}"

    # The outcome is binary, so correlating with its ranks is equivalent to correlating with the flag itself.
    correlation_sql = """try_divide(sum(success * rank), sqrt(
        sum((success + other) * rank * rank) * sum(success) * sum(other) / sum(success + other))) AS rank_correlation"""
    agg_exprs = [
        "sum(success + other) AS respondents",
        build_median_sql("success"),
        build_median_sql("other"),
        correlation_sql,
    ]
    return (
        histogram.withColumn("rank", centered_rank)
        .groupBy(*group_keys)
        .agg(*map(expr, agg_exprs))
    )


def get_departing_seniors(terms: DataFrame, roster: DataFrame) -> DataFrame:
    """Return students last enrolled as seniors before the latest term, with a `responded` survey flag."""
    latest_term = terms.agg(F.max("term")).scalar()
    latest_records = last_per_key(terms, ["student_id"], ["term"])
    departing_seniors = latest_records.filter(
        (col("college_year") == "Senior") & (col("term") < latest_term)
    )
    responses = roster.selectExpr("student_id", "outcome", "true AS responded")
    return (
        departing_seniors.withColumn("leaving_year", term_year("term"))
        .join(responses, "student_id", "left")
        .fillna(False)
    )


def compute_response_rates(departing_seniors: DataFrame) -> DataFrame:
    """Compute the share of departing seniors with a valid survey response, per year and program."""
    return departing_seniors.groupBy("leaving_year", "college_program").agg(
        expr("count(*) AS leavers"),
        expr("count_if(responded) AS respondents"),
        expr("count_if(responded) / count(*) AS response_rate"),
    )
