"""Predict which active students will stay enrolled but have no activity in the next regular term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, expr, when

from quadtrail.domain import COUNT_COLUMNS
from quadtrail.functions.terms import SUMMER, next_regular_term, term_code
from quadtrail.models.classifier import Classifier
from quadtrail.sources.scratch import keeps_only_result, materialize

LAPSE_CLASSIFIER = Classifier(
    numbers=(
        "5 * log1p(activities)",
        "3 * log1p(usual_activities)",
        "log1p(active_days)",
        "idle_share",
        *(f"log1p({name})" for name in COUNT_COLUMNS),
    ),
    categories=("standing", "college_program"),
)


def build_lapse_examples(engagement_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Build one example per student and active winter or fall term, if enrolled in the next regular term.

    The `lapsed` label is true if that next term had no activity, and null until its data is exported.
    All other columns are known by the end of the example's own term.
    """
    cumulative_window = Window.partitionBy("student_id").orderBy("term")
    derived_columns = {
        "usual_activities": avg("activities").over(cumulative_window),
        "idle_share": avg(expr("int(activities = 0)")).over(cumulative_window),
        "standing": concat("college_year", term_code("term")),
        "next_term": next_regular_term("term"),
    }
    examples_df = engagement_df.withColumns(derived_columns).filter(
        (term_code("term") != SUMMER) & (col("activities") > 0)
    )
    enrollment_df = terms_df.selectExpr("student_id", "term AS next_term")
    labels_df = engagement_df.selectExpr(
        "student_id", "term AS next_term", "activities = 0 AS lapsed"
    )
    return examples_df.join(
        enrollment_df.join(labels_df, enrollment_df.columns, "left"),
        enrollment_df.columns,
    )


@keeps_only_result
def predict_lapses(
    engagement_df: DataFrame, terms_df: DataFrame, path: str
) -> DataFrame:
    """Predict the lapse risk of every example, holding out the latest labeled term as the test set."""
    examples_df = materialize(build_lapse_examples(engagement_df, terms_df))
    test_term = examples_df.filter("lapsed IS NOT NULL").agg(F.max("term")).first()[0]
    data_split = (
        when(col("lapsed").isNull(), "open")
        .when(col("term") == test_term, "test")
        .otherwise("train")
    )
    dataset_df = examples_df.withColumns(
        {"data_split": data_split, "label": col("lapsed").cast("double")}
    )
    scored_df = LAPSE_CLASSIFIER.train_and_score(dataset_df, path)
    return scored_df.selectExpr(
        "student_id", "term", "lapsed", "data_split", "chance AS risk"
    )
