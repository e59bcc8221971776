"""Recommend events that a student has not attended yet, based on students with similar preferences."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    pmod,
    xxhash64,
)

from quadtrail.functions.times import to_calendar_date
from quadtrail.insights.events import get_titled_checkins
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import number_rows, top_per_key
from quadtrail.sources.scratch import keeps_only_result, materialize

# Number of hash buckets for event titles. This also caps the vector size of the most active student.
_NUM_FEATURES = 2**13

# Weight of the global popularity prior, in students per cluster. Helps rank titles a cluster has rarely attended.
_PRIOR_STUDENTS = 5

_STUDENTS_PER_TASK = 100_000


@keeps_only_result
def recommend_events(
    activities_df: DataFrame,
    before: date = date(2025, 1, 1),
    top_k: int = 5,
    num_clusters: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return the `top_k` unseen event titles for each student with a check-in earlier than `before`.

    Later check-ins are ignored. Students are clustered by attendance history, and all titles are ranked
    per cluster. A student who has attended n titles only needs the first n + `top_k` as candidates, so
    the cost scales with the number of check-ins and avoids scoring every student against the full
    catalog. `score` is the title's smoothed attendee count within the cluster.
    """
    history_df = get_titled_checkins(activities_df).filter(
        to_calendar_date("activity_time") < before
    )
    history_df = materialize(history_df.select("student_id", "event_title").distinct())
    assignments_df = _cluster_students(history_df, num_clusters, seed)

    cluster_counts = array(
        *(count_if(col("taste") == cluster_id) for cluster_id in range(num_clusters))
    )
    titles = skew_safe_join(history_df, assignments_df, ["student_id"]).groupBy(
        "event_title"
    )
    titles = titles.agg(
        cluster_counts.alias("per_group"),
        (count("*") / max(assignments_df.count(), 1)).alias("share"),
    )
    scores_df = titles.selectExpr(
        "*", "posexplode(per_group) AS (taste, attendees)"
    ).selectExpr(
        "taste", "event_title", f"-(attendees + {_PRIOR_STUDENTS} * share) AS cost"
    )
    ranked_df = number_rows(
        materialize(scores_df), ["taste"], ["cost", "event_title"], "position"
    )

    candidates_df = assignments_df.selectExpr(
        "student_id", "taste", f"explode(sequence(1L, attended + {top_k})) AS position"
    )
    unseen_df = skew_safe_join(candidates_df, ranked_df, ["taste", "position"]).join(
        history_df, history_df.columns, "left_anti"
    )
    top_k_df = top_per_key(unseen_df, ["student_id"], ["position"], top_k, "pick_rank")
    return top_k_df.selectExpr(
        "student_id", "pick_rank", "event_title", "-cost AS score"
    )


def _cluster_students(history_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each student's spherical k-means cluster (`taste`) and distinct title count (`attended`)."""
    students_df = history_df.groupBy("student_id").agg(
        count("*").alias("attended"),
        collect_set(pmod(xxhash64("event_title"), _NUM_FEATURES)).alias("titles"),
    )
    students_df = materialize(students_df)
    num_partitions = math.ceil(students_df.count() / _STUDENTS_PER_TASK)
    if not num_partitions:
        return students_df.selectExpr("student_id", "attended", "0 AS taste")

    # Initial centroids are sampled by row position, so partitioning and row order must depend only on the data.
    students_df = students_df.repartition(
        num_partitions, "student_id"
    ).sortWithinPartitions("student_id")
    tf_df = HashingTF(
        inputCol="titles", outputCol="counts", numFeatures=_NUM_FEATURES, binary=True
    ).transform(students_df)
    # Rare titles are more informative. The offset prevents a zero vector when everyone attends the same title.
    idf_weights = IDF(inputCol="counts", outputCol="weighted").fit(tf_df).idf + 0.1
    features_df = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    ).transform(tf_df)
    model = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        maxIter=10,
        seed=seed,
        predictionCol="taste",
    ).fit(features_df)
    return materialize(
        model.transform(features_df).select("student_id", "attended", "taste")
    )
