"""Incremental connected components, with each component labeled by its minimum node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest

from quadtrail.operators.joins import skew_safe_join
from quadtrail.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return each connected `node` with its component's minimum node as `label`, omitting the minimum nodes themselves.

    `edges` has the columns `one` and `other`, and `known` is a previous result to extend. Each
    iteration hooks every component to its minimum neighbor and compresses paths by pointer jumping.
    Every two iterations at least halve the number of components that still have edges, and a star
    or clique converges in one.
    """
    labels = known
    edges = materialize(edges)
    if known is not None and not edges.isEmpty():
        edges = _contract_edges(edges, known)
    while labels is None or not edges.isEmpty():
        parents = edges.groupBy(greatest("one", "other").alias("node")).agg(
            expr("min(least(one, other)) AS label")
        )
        roots = _compress_paths(materialize(parents.filter("node != label")))
        labels = (
            roots
            if labels is None
            else materialize(relabel(labels, "label", roots).unionByName(roots))
        )
        edges = _contract_edges(edges, roots)
    return labels


def relabel(
    df: DataFrame, column: str, labels: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabeled nodes unchanged."""
    lookup_df = labels.selectExpr(f"node AS {column}", "label AS new_label")
    joined_df = skew_safe_join(df, lookup_df, [column], "left", sample_from)
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = materialize(
            relabel(parents.withColumn("parent", col("label")), "label", parents)
        )
        parents = grandparents.select("node", "label")
        if grandparents.filter("label != parent").isEmpty():
            return parents


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled_edges = relabel(
        relabel(edges, "one", labels), "other", labels, sample_from=edges
    )
    return materialize(relabeled_edges.filter("one != other").distinct())
