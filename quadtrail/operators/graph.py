"""Connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quadtrail.operators.joins import skew_safe_join
from quadtrail.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph given as a two-column edge list.

    Returns each `node` that has an edge to another node, with a `component` label that is one of the
    component's nodes. Each iteration contracts every node into the node with the smallest hash among
    itself and its neighbors. Reseeding the hash each iteration shrinks the graph by a constant factor
    regardless of topology, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges_df = materialize(_normalize_edges(edge_list_df.toDF("one", "other")))
    contractions = []
    for seed in count():
        adjacency_df = edges_df.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        candidates_df = adjacency_df.selectExpr(
            "node", "explode(array(node, neighbour)) AS candidate"
        )
        contraction_df = candidates_df.groupBy("node").agg(
            expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component")
        )
        contractions.append(materialize(contraction_df))
        edges_df = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(edges_df, "one", contractions[-1]),
                    "other",
                    contractions[-1],
                )
            )
        )
        if edges_df.isEmpty():
            break

    labels_df = contractions.pop()
    while len(contractions) > 1:
        labels_df = materialize(_relabel(contractions.pop(), "component", labels_df))
    return (
        _relabel(contractions.pop(), "component", labels_df)
        if contractions
        else labels_df
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return ordered_df.filter("one != other").distinct()


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = skew_safe_join(
        df,
        labels_df.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)
