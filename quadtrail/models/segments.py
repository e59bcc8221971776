"""Segment students by their usage of each service type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    log1p,
    sqrt,
)

from quadtrail.domain import COUNT_COLUMNS
from quadtrail.operators.ranking import number_rows
from quadtrail.operators.reshape import sum_by_event_type
from quadtrail.sources.scratch import materialize, temporary_tables

Profile = Sequence[float]

# Squared distances below this are floating-point error from averaging identical profiles.
_SAME_PROFILE_TOLERANCE = 1e-20


class Segmentation(NamedTuple):
    """Segment assignments per student, and the size and mean profile of each segment."""

    students: DataFrame
    segments: DataFrame


def segment_students(
    activities_df: DataFrame,
    num_segments: int = 5,
    tolerance: float = 0.02,
    max_iterations: int = 200,
) -> Segmentation:
    """Cluster students with k-means on their profile, the log1p activity count for each event type.

    Centroids are initialized from equal-sized groups ordered by total activity, so the result is never
    worse than that baseline, which MLlib's random initialization would not guarantee. Converges once
    the fraction of students closer to another segment's mean is at most `tolerance`, and raises if
    that takes more than `max_iterations`. Segments are numbered by descending size.
    """
    students_df = activities_df.groupBy("student_id").agg(
        *sum_by_event_type(), count("*").alias("activities")
    )
    students_df = materialize(
        students_df.withColumns({name: log1p(name) for name in COUNT_COLUMNS})
    )
    num_students = students_df.count()

    with temporary_tables(students_df.sparkSession):
        centroids = [
            cluster.mean
            for cluster in _summarize_clusters(
                _split_into_equal_groups(students_df, num_students, num_segments)
            )
        ]
    clusters = _assign_clusters(students_df, centroids, centroids)
    for _ in range(max_iterations):
        means = [cluster.mean for cluster in clusters]
        # Reseed an empty cluster with the profile farthest from its centroid.
        farthest = max((cluster.worst for cluster in clusters), default=None)
        reseeded = (
            [farthest.profile]
            if len(clusters) < num_segments
            and farthest
            and farthest.squared > _SAME_PROFILE_TOLERANCE
            else []
        )
        next_clusters = _assign_clusters(
            students_df,
            means + reseeded,
            [centroids[cluster.group] for cluster in clusters],
        )
        if (
            not reseeded
            and sum(cluster.moved for cluster in next_clusters)
            <= tolerance * num_students
        ):
            break
        centroids, clusters = means + reseeded, next_clusters
    else:
        raise RuntimeError(
            f"the segments have not settled after {max_iterations} passes"
        )

    clusters_by_size = sorted(clusters, key=lambda cluster: -cluster.size)
    segment = array_position(
        lit([cluster.group for cluster in clusters_by_size]).cast("array<int>"),
        _nearest_centroid(centroids)["group"],
    )
    squared_distances = array(
        *(expr(_squared_distance_sql(cluster.mean)) for cluster in clusters_by_size)
    ).cast("array<double>")
    assigned_df = students_df.withColumn("segment", segment.cast("int"))
    distance = sqrt(element_at(squared_distances, col("segment")))
    mean_profile = [avg(name).alias(name) for name in COUNT_COLUMNS]
    return Segmentation(
        assigned_df.select(
            "student_id", "activities", "segment", distance.alias("distance")
        ),
        assigned_df.groupBy("segment").agg(count("*").alias("students"), *mean_profile),
    )


def _split_into_equal_groups(
    students_df: DataFrame, num_students: int, num_groups: int
) -> DataFrame:
    """Split students into equal-sized groups ordered by activity. As with `ntile`, earlier groups get the remainder."""
    group_size, remainder = divmod(num_students, num_groups)
    upper_bounds = [
        group_size * i + min(i, remainder) for i in range(1, num_groups + 1)
    ]
    ranked_df = number_rows(students_df, [], ["activities", "student_id"], "position")
    return ranked_df.withColumn(
        "group", expr(" + ".join(f"int(position > {bound})" for bound in upper_bounds))
    )


def _assign_clusters(
    students_df: DataFrame,
    centroids: Sequence[Profile],
    previous_centroids: Sequence[Profile],
) -> list[Row]:
    """Assign students to their nearest centroid and summarize each cluster.

    `moved` counts the students reassigned since `previous_centroids`, and `worst` holds the farthest profile.
    """
    assigned_df = students_df.select(
        "*",
        _nearest_centroid(centroids).alias("nearest"),
        _nearest_centroid(previous_centroids)["group"].alias("was"),
    )
    return _summarize_clusters(
        assigned_df.select("*", "nearest.*"),
        expr("count_if(group != was) AS moved"),
        expr(
            f"max(struct(squared, array({', '.join(COUNT_COLUMNS)}) AS profile)) AS worst"
        ),
    )


def _summarize_clusters(assigned_df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect the `size` and `mean` profile of each non-empty cluster, sorted by cluster index."""
    mean_profile = expr(
        f"array({', '.join(f'avg({name})' for name in COUNT_COLUMNS)}) AS mean"
    )
    return sorted(
        assigned_df.groupBy("group")
        .agg(count("*").alias("size"), mean_profile, *extra_aggs)
        .collect()
    )


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    candidates = [
        f"struct({_squared_distance_sql(centroid)}, {index})"
        for index, centroid in enumerate(centroids)
    ]
    return expr(
        f"array_min(CAST(array({', '.join(candidates)}) AS ARRAY<STRUCT<squared: DOUBLE, group: INT>>))"
    )


def _squared_distance_sql(centroid: Profile) -> str:
    return " + ".join(
        f"pow({name} - {value!r}D, 2)" for name, value in zip(COUNT_COLUMNS, centroid)
    )
