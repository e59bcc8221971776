"""Train, evaluate, save and apply a binary classifier."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from quadtrail.sources.stored import AppendedTable


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on numeric and categorical features.

    `numbers` are non-null SQL expressions and `categories` are string columns. Categorical features
    are hashed, so unseen values need no retraining. The same L2 `penalty` applies to every coefficient
    and weakens as the training set grows. Features are not standardized, so those on a larger scale
    are regularized less.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    penalty: float = 30.0

    def fit(self, train_df: DataFrame, row_count: int) -> PipelineModel:
        """Fit on rows with a `label` of 0 or 1. The pipeline includes the feature stages, so it can score raw rows."""
        numeric_features = {
            f"_number_{index}": expression
            for index, expression in enumerate(self.numbers)
        }
        features_sql = ", ".join(
            f"{expression} AS {name}" for name, expression in numeric_features.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=list(self.categories),
                outputCol="_categories",
                numFeatures=512,
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "_categories"], outputCol="features"
            ),
            LogisticRegression(
                regParam=self.penalty / row_count, standardization=False, tol=1e-5
            ),
        ]
        return Pipeline(stages=stages).fit(train_df)

    def train_and_score(self, df: DataFrame, path: str) -> DataFrame:
        """Fit on rows whose `data_split` is `train`, then add `chance`, the probability of label 1, to all rows.

        The model is saved under `path`, which is also a table with one row per training run recording the
        model path and its metrics on the `test` split. `df` is read several times, so materialize it first.
        """
        split_counts = dict(df.groupBy("data_split").count().collect())
        model = (
            self.fit(df.filter("data_split = 'train'"), split_counts["train"])
            if "train" in split_counts
            else None
        )
        model_path = f"{path}/model-{uuid.uuid4().hex}" if model else None
        if model:
            model.save(model_path)

        scored_df = score_rows(model, df)
        test_df = scored_df.filter("data_split = 'test'")
        auc = (
            BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(test_df)
            if "test" in split_counts
            else None
        )
        metrics_df = test_df.agg(
            lit(model_path).cast("string").alias("model_path"),
            lit(split_counts.get("train", 0)).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            when(F.min("label") < F.max("label"), lit(auc).cast("double")).alias(
                "area_under_roc"
            ),
            expr("avg(pow(chance - label, 2)) AS brier_score"),
        )
        AppendedTable(df.sparkSession, path).append(metrics_df, model_path=model_path)
        return scored_df


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest model saved under `path`, or return None if that run had no training rows."""
    model_path = AppendedTable(spark, path).current().notes["model_path"]
    return PipelineModel.load(model_path) if model_path else None


def score_rows(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a `chance` column with the probability of label 1, or 0.5 if there is no model."""
    if model is None:
        return df.withColumn("chance", lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("chance")
    )
