"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic text and one on non-toxic text.

A document's `evidence` is its log-likelihood ratio: the mean per-word log-likelihood under the toxic
model minus that under the non-toxic model. A sigmoid, centred on the decision threshold that best
separates the training examples, maps this ratio to a score.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, concat_ws, exp, when, xxhash64

from quadtrail.llm.batches import map_column
from quadtrail.llm.columns import text_or_empty
from quadtrail.llm.kneser_ney import (
    ClassLanguageModels,
    SmoothingConfig,
    fit_class_models,
    tokenize,
)
from quadtrail.sources.scratch import materialize, temporary_tables


class ToxicityModel(NamedTuple):
    """The per-class language models and the sigmoid calibration parameters.

    `cut` is the log-likelihood ratio that scores 0.5. Raising the ratio by `scale` multiplies the odds by e.
    """

    language_models: ClassLanguageModels
    cut: float
    scale: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Uses the full text of the `examples_per_class` documents with the lowest id hashes in each class.
    Null labels are ignored, duplicate rows count once, and an id with conflicting labels is treated
    as toxic. If either class has no examples, the model never predicts toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    with temporary_tables(docs.sparkSession):
        doc_labels = materialize(doc_labels.agg((F.max("toxic") == 1).alias("label")))
        non_toxic_sample, toxic_sample = (
            doc_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(examples_per_class)
            for label in (False, True)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = materialize(
            texts.join(
                broadcast(non_toxic_sample.union(toxic_sample)), "doc_id"
            ).distinct()
        )
        models = fit_class_models(examples, smoothing)
        scored = (
            _add_log_likelihood_ratio(examples.select("label", "text"), models)
            .select("evidence", "label")
            .toArrow()
        )
        toxic_prior = doc_labels.agg(avg(col("label").cast("int"))).first()[0]
    return ToxicityModel(
        models,
        *_calibrate(
            scored["evidence"].to_numpy(), scored["label"].to_numpy(), toxic_prior
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document with `doc_id`, a `score` from 0 to 1, `predicted` and both mean log-likelihoods.

    `predicted` is 1 if the score is at least 0.5. Scoring uses only the text, does not truncate it
    and needs no shuffle. Text that is null or has no words scores 0. Duplicate rows are scored
    individually, other columns are ignored, and empty input gives empty output.
    """
    scored = _add_log_likelihood_ratio(
        docs.select("doc_id", text_or_empty().alias("text")), model.language_models
    )
    sigmoid = 1 / (1 + exp((model.cut - col("evidence")) / model.scale))
    score = when(col("ordinary_log_likelihood") < 0, sigmoid).otherwise(0.0)
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def _add_log_likelihood_ratio(df: DataFrame, models: ClassLanguageModels) -> DataFrame:
    tokenized = df.withColumn("text", concat_ws(" ", tokenize(col("text"))))
    result_schema = "ordinary_log_likelihood double, toxic_log_likelihood double"
    scored = map_column(tokenized, "text", models.log_likelihoods, result_schema)
    return scored.withColumn(
        "evidence", col("toxic_log_likelihood") - col("ordinary_log_likelihood")
    )


def _calibrate(
    log_ratios: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Return the decision threshold that minimises the class-weighted error, and the sigmoid scale.

    Classes are weighted by their frequency in the full label set. The scale puts the medians of the
    two classes eight log-odds units apart.
    """
    unique_ratios, inverse = np.unique(log_ratios, return_inverse=True)
    if is_toxic.all() or not is_toxic.any() or np.ptp(unique_ratios) < 1e-12:
        return np.inf, 1.0
    cost_if_negative = np.where(
        is_toxic, toxic_prior / is_toxic.sum(), (toxic_prior - 1) / (~is_toxic).sum()
    )
    best_index = np.argmin(np.cumsum(np.bincount(inverse, cost_if_negative))[:-1])
    separation = max(
        np.median(log_ratios[is_toxic]) - np.median(log_ratios[~is_toxic]),
        unique_ratios[best_index + 1] - unique_ratios[best_index],
    )
    return (
        float(unique_ratios[best_index] + unique_ratios[best_index + 1]) / 2,
        float(separation) / 8,
    )
