"""Estimate odds ratios and predict graduate success from the wide outcome report."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, lit, log1p, when

from quadtrail.functions.text import is_positive_count
from quadtrail.models.classifier import Classifier
from quadtrail.reports.outcome import TOTAL_COLUMNS
from quadtrail.sources.scratch import keeps_only_result, materialize

_GPA = "try_cast(replace(gpa, ',', '.') AS DOUBLE)"

# Total activity is the best-established signal. Scaling it up reduces its regularization so it dominates in small samples.
SUCCESS_CLASSIFIER = Classifier(
    numbers=(
        f"5 * log1p({' + '.join(TOTAL_COLUMNS)})",
        *(f"log1p({name})" for name in TOTAL_COLUMNS),
        "IF(internships RLIKE '^[1-9]', 2, 0)",
        f"IF({_GPA} > 0 AND {_GPA} <= 5, 2 * ({_GPA} - 3), 0)",
    ),
    categories=("college_program", "college_major"),
)


@keeps_only_result
def estimate_success_odds_ratios(outcomes_df: DataFrame) -> DataFrame:
    """Estimate the odds ratio of success per engagement type, controlling for the other types and student background.

    Totals are log1p-transformed. The objective is the summed log loss plus half the sum of squared
    coefficients, which has a unique optimum even if a predictor perfectly separates the outcomes.
    """
    predictors = {
        **{name: log1p(name) for name in TOTAL_COLUMNS},
        "internships": is_positive_count("internships"),
        **{
            name: col(name).eqNullSafe("Y")
            for name in ("honors_college", "urm_status", "fg")
        },
    }
    feature_array = array(
        *(predictor.cast("double") for predictor in predictors.values())
    )
    train_df = outcomes_df.filter("outcome IS NOT NULL").select(
        expr("double(outcome) AS label"), feature_array.alias("values")
    )
    train_df = materialize(train_df)
    label_counts = dict(train_df.groupBy("label").count().collect())
    num_respondents = sum(label_counts.values())

    odds_ratios = []
    if len(label_counts) == 2:
        # Spark averages the loss, so divide the penalty by the row count to match the summed objective.
        regression = LogisticRegression(
            regParam=1 / num_respondents, standardization=False, tol=1e-15, maxIter=500
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("values"))
        )
        odds_ratios = [
            math.exp(coefficient)
            for coefficient in (*model.coefficients, model.intercept)
        ]
    named_ratios = arrays_zip(
        lit([*predictors, "intercept"]), lit(odds_ratios).cast("array<double>")
    )
    result_df = outcomes_df.sparkSession.range(1).select(
        inline(named_ratios), lit(num_respondents).cast("long")
    )
    return result_df.toDF("predictor", "odds_ratio", "respondents").dropna()


@keeps_only_result
def predict_success(
    outcomes_df: DataFrame, path: str, test_years: Sequence[str] = ("2024", "2025")
) -> DataFrame:
    """Predict each respondent's probability of success, training on survey years outside `test_years`."""
    dataset_df = outcomes_df.filter("outcome IS NOT NULL").select(
        "student_id",
        "outcome",
        "internships",
        "gpa",
        *SUCCESS_CLASSIFIER.categories,
        *TOTAL_COLUMNS,
        col("outcome").cast("double").alias("label"),
        when(col("survey_year").isin(*test_years), "test")
        .otherwise("train")
        .alias("data_split"),
    )
    scored_df = SUCCESS_CLASSIFIER.train_and_score(materialize(dataset_df), path)
    return scored_df.selectExpr(
        "student_id", "outcome", "data_split", "chance AS success_probability"
    )
