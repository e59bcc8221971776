"""Raking and inverse propensity weights for balancing groups of students.

Students with the same covariates get the same weight, so both methods iterate over a table with one
row per covariate combination (cell). Student rows are only aggregated and joined to the result.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, try_divide

from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import first_per_key
from quadtrail.operators.sizing import fits_broadcast
from quadtrail.reports.cohort import ATTENDEE, CONTROL
from quadtrail.sources.scratch import keeps_only_result, materialize

RAKING_COLUMNS = ("college_program", "gender", "urm_status")
PROPENSITY_COVARIATES = (
    "college_program",
    "gender",
    "honors_college",
    "urm_status",
    "fg",
)

_MAX_ODDS = 1e9
_PASSES_PER_ROUND = 3

# Cohorts smaller than this often cannot be balanced, so they get best-effort weights.
_MIN_COHORT_SIZE = 200


@keeps_only_result
def compute_raking_weights(seniors_df: DataFrame, passes: int = 10) -> DataFrame:
    """Weight the respondents from `get_departing_seniors` so that each year's weights sum to its class size.

    Each pass scales the weights to match the class's marginal totals for each of `RAKING_COLUMNS` in turn.
    """
    cell = struct("leaving_year", *RAKING_COLUMNS).alias("cell")
    students_df = materialize(
        seniors_df.select("student_id", "leaving_year", "outcome", "responded", cell)
    )
    cells_df = students_df.groupBy("cell").agg(
        count("*").alias("leavers"), count_if("responded").alias("respondents")
    )
    cells_df = _materialize_for_iteration(cells_df).withColumn(
        "survey_weight", lit(1.0)
    )
    for column in RAKING_COLUMNS * passes:
        category_window = Window.partitionBy("leaving_year", column)
        # A category with no respondents gets a null weight, which never reaches the output.
        scale = try_divide(
            F.sum("leavers").over(category_window),
            expr("sum(survey_weight * respondents)").over(category_window),
        )
        cells_df = cells_df.withColumn("survey_weight", col("survey_weight") * scale)
    weighted_df = skew_safe_join(
        students_df.filter("responded"),
        cells_df.select("cell", "survey_weight"),
        ["cell"],
    )
    return weighted_df.select("student_id", "leaving_year", "outcome", "survey_weight")


@keeps_only_result
def compute_propensity_weights(
    cohorts: DataFrame, terms: DataFrame, max_gap: float = 0.05, max_rounds: int = 100
) -> DataFrame:
    """Compute each cohort member's propensity to attend from first-term covariates, and the inverse propensity weight.

    Uses a logistic model with one coefficient per covariate value, fitted for balance rather than
    likelihood (Imai and Ratkovic, "Covariate balancing propensity score", 2014). Iterates until the
    weighted shares of every value present in both cohorts differ by at most `max_gap`, and raises
    if the fit does not converge within `max_rounds`.
    """
    first_terms_df = first_per_key(terms, ["student_id"], ["term"])
    students_df = cohorts.select("student_id", "tag").join(first_terms_df, "student_id")
    students_df = materialize(
        students_df.select(
            "student_id", "tag", struct(*PROPENSITY_COVARIATES).alias("cell")
        )
    )
    cells_df = students_df.groupBy("cell").agg(
        count_if(col("tag") == ATTENDEE).alias("attendees"),
        count_if(col("tag") == CONTROL).alias("controls"),
    )
    cells_df = _materialize_for_iteration(cells_df)
    num_attendees, num_controls = cells_df.agg(
        F.sum("attendees"), F.sum("controls")
    ).first()
    if num_attendees and num_controls:
        allowed_gap = (
            max_gap if min(num_attendees, num_controls) >= _MIN_COHORT_SIZE else 1.0
        )
        cells_df = _fit_odds(
            cells_df.withColumn("odds", lit(num_attendees / num_controls)),
            max_gap / 5,
            allowed_gap,
            max_rounds,
        )
    else:
        cells_df = cells_df.withColumn("odds", lit(1.0))
    return skew_safe_join(
        students_df,
        cells_df.selectExpr("cell", "odds / (1 + odds) AS propensity"),
        ["cell"],
    ).selectExpr(
        "student_id",
        "tag",
        "propensity",
        f"1 / IF(tag = '{ATTENDEE}', propensity, 1 - propensity) AS cohort_weight",
    )


def _fit_odds(
    cells_df: DataFrame, target_gap: float, allowed_gap: float, max_rounds: int
) -> DataFrame:
    """Calibrate each covariate in turn until the largest gap is within `target_gap`, or plateaus within `allowed_gap`.

    A value present in only one cohort, such as a program with a mandatory presentation, reduces the
    shares of all other values. Its weight cannot drop below its student count, so that cohort's total
    weight must increase instead. `cohort_weight_ratio` is the ratio of total attendee to control weight.
    """
    cohort_weight_ratio, gap = 1.0, 1.0
    overlap_ratios = dict.fromkeys(PROPENSITY_COVARIATES, 1.0)
    for _ in range(max_rounds):
        for covariate in [*overlap_ratios] * _PASSES_PER_ROUND:
            cells_df = _calibrate_odds(
                cells_df, covariate, cohort_weight_ratio * overlap_ratios[covariate]
            )
        cells_df = _materialize_for_iteration(cells_df.drop(*PROPENSITY_COVARIATES))
        balance_stats = _measure_covariate_balance(cells_df)
        previous_gap = gap
        gap = max((row.gap for row in balance_stats), default=0.0)
        if gap <= target_gap or 0.9 * previous_gap <= gap <= allowed_gap:
            return cells_df
        overlap_ratios = {
            row.name: row.attendees_shared / row.controls_shared
            for row in balance_stats
        }
        structural_gap = max(
            (
                row.largest * (row.controls_shared - row.attendees_shared)
                for row in balance_stats
            ),
            key=abs,
        )
        if abs(structural_gap) > 0.9 * allowed_gap:
            cohort_weight_ratio *= (abs(structural_gap) / (0.8 * allowed_gap)) ** (
                1 if structural_gap > 0 else -1
            )
    raise RuntimeError(
        f"the cohorts still differ by {gap:.3f} after {max_rounds} rounds"
    )


def _measure_covariate_balance(cells_df: DataFrame) -> list[Row]:
    """Collect balance statistics per covariate, over the values present in both cohorts.

    Each row holds the values' combined share in each cohort, the largest share and the largest gap.
    """
    weights = cells_df.selectExpr(
        *PROPENSITY_COVARIATES,
        "attendees * (1 + 1 / odds) AS one",
        "controls * (1 + odds) AS other",
    )
    weights = weights.unpivot(
        ["one", "other"], list(PROPENSITY_COVARIATES), "name", "value"
    ).groupBy("name", "value")
    shares_df = weights.agg(
        F.sum("one").alias("one"), F.sum("other").alias("other")
    ).selectExpr(
        "name",
        *(
            f"{cohort} / sum({cohort}) OVER (PARTITION BY name) AS {cohort}"
            for cohort in ("one", "other")
        ),
    )
    balance_df = (
        shares_df.filter("one > 0 AND other > 0")
        .groupBy("name")
        .agg(
            expr("sum(one) AS attendees_shared"),
            expr("sum(other) AS controls_shared"),
            expr("max(one + other) / sum(one + other) AS largest"),
            expr("max(abs(one - other)) AS gap"),
        )
    )
    return sorted(balance_df.collect())


def _calibrate_odds(cells_df: DataFrame, covariate: str, ratio: float) -> DataFrame:
    """Scale the odds for each covariate value by the x that solves attendees + A / x = ratio * (controls + B * x).

    A is the sum of attendees / odds, and B is the sum of controls * odds. A pseudocount of 0.5 is
    added to both to keep the update finite when a value is missing from one cohort.
    """
    window_sql = f"OVER (PARTITION BY {covariate})"
    sums_df = cells_df.selectExpr(
        "*",
        f"sum(attendees - {ratio:e} * controls) {window_sql} AS excess",
        f"sum(attendees / odds) {window_sql} + 0.5 AS a",
        f"sum({ratio:e} * controls * odds) {window_sql} + 0.5 AS b",
    )
    scaled_odds_sql = "odds * (excess + sqrt(excess * excess + 4 * a * b)) / (2 * b)"
    clipped_odds_sql = (
        f"greatest({1 / _MAX_ODDS:e}, least({_MAX_ODDS:e}, {scaled_odds_sql}))"
    )
    return sums_df.selectExpr(
        "* EXCEPT (odds, excess, a, b)", f"{clipped_odds_sql} AS odds"
    )


def _materialize_for_iteration(cells_df: DataFrame) -> DataFrame:
    """Materialize the cells, coalescing a small table to one partition to avoid a shuffle in every step."""
    materialized_df = materialize(cells_df)
    return (
        materialized_df.coalesce(1)
        if fits_broadcast(materialized_df)
        else materialized_df
    ).select("*", "cell.*")
