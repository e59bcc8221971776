"""Entry points that run the models on a directory of input tables.

Keyword options are forwarded to the underlying model function. Entry points that accept
`output_dir` save their model artifacts there, or in scratch storage if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from quadtrail.campus import Campus
from quadtrail.insights.outcomes import get_departing_seniors
from quadtrail.models import (
    disengagement,
    forecast,
    recommendations,
    segments,
    success,
    weighting,
)


def survey_raking_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute raking weights that make survey respondents representative of their departing class."""
    campus = Campus(spark, data_dir)
    seniors_df = get_departing_seniors(
        campus.student_terms("college_year", *weighting.RAKING_COLUMNS), campus.roster
    )
    return weighting.compute_raking_weights(seniors_df, **options)


def presentation_propensity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each student's propensity to attend, and weights that balance covariates across both cohorts."""
    campus = Campus(spark, data_dir)
    return weighting.compute_propensity_weights(
        campus.cohorts,
        campus.student_terms(*weighting.PROPENSITY_COVARIATES),
        **options
    )


def outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratio of graduate success for each engagement type."""
    return success.estimate_success_odds_ratios(Campus(spark, data_dir).outcomes)


def event_recommendations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recommend new events to each student based on what similar students attended."""
    return recommendations.recommend_events(
        Campus(spark, data_dir, ["Events"]).activities, **options
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return forecast and actual student counts per program, service and week of the upcoming term."""
    return forecast.forecast_demand(
        Campus(spark, data_dir).enrolled_activities("college_program"), **options
    )
