"""Temperature sampling of data sources, to rebalance their shares of a token budget.

A source's weight is its share of the tokens raised to an exponent, normalised. An exponent of 1
preserves the original shares, and 0 weights all sources equally. Tokens are words delimited by
ASCII whitespace, unless the caller supplies a token count.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    size,
    sqrt,
    to_json,
    xxhash64,
)

from quadtrail.llm.columns import pack, unpack, text_or_empty, split_words
from quadtrail.operators.joins import skew_safe_join
from quadtrail.sources.scratch import materialize

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target parameters for a data mixture.

    `entropy` is the entropy of the source weights, as a fraction of that of uniform weights. The
    weights are flattened just enough to reach it, but never so far that a source is read more than
    `max_epochs` times. The token budget is `budget_share` times the token count of the corpus.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("the entropy must lie between 0 and 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within max_epochs times the corpus"
            )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Sample documents so that each `source` fills its weighted quota of the budget, one row per draw.

    A source of n documents is hash-partitioned into about sqrt(n) blocks. Every epoch reads the
    blocks in a new seeded order, and reading stops before the first document that would exceed the
    source's quota. So the budget is never exceeded, a source falls short by less than one document,
    and no document is repeated until all others from its source have been sampled.

    Returns all columns plus `epoch` (0-based), `n_tokens`, the source's `weight`, and a `position`
    between 0 and 1; these overwrite existing columns of the same names. Sorting by position
    interleaves the sources evenly. Documents without tokens, such as null and empty texts, are never
    sampled. A null source is treated as a separate source. Duplicate rows count as separate
    documents, and ties between them are harmless. Empty input gives empty output. The result
    doesn't depend on the partitioning.
    """
    token_count = (
        size(split_words(text_or_empty())) if token_count is None else token_count
    )
    packed_df = pack(
        docs,
        source=to_json(array("source")),
        lot=xxhash64(lit(target.seed), "doc_id", "text"),
        n_tokens=greatest(token_count.cast("long"), lit(0)),
    )
    block_counts = materialize(
        packed_df.groupBy("source").agg(ceil(sqrt(count("*"))).alias("blocks"))
    )
    assigned_df = skew_safe_join(packed_df, block_counts, ["source"]).withColumn(
        "block", pmod("lot", "blocks")
    )
    blocks = assigned_df.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    block_reads = _schedule_block_reads(
        materialize(blocks.filter("block_tokens > 0")), target
    )

    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = assigned_df.withColumn("end", F.sum("n_tokens").over(block_window))
    sampled_df = cumulative_df.join(block_reads, ["source", "block"]).filter(
        "n_tokens > 0 AND start + end <= quota"
    )
    return unpack(
        sampled_df,
        epoch=col("epoch"),
        n_tokens=col("n_tokens"),
        weight=col("weight"),
        position=expr("(start + end - n_tokens / 2) / quota"),
    )


def choose_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent for a corpus in which `source_counts[i]` sources have `token_counts[i]` tokens each.

    Both the entropy and the epochs of the smallest source decrease as the exponent increases, so the
    exponents that flatten the weights more than needed or allowed form one interval starting at 0.
    Its upper bound is found by bisection.
    """
    if source_counts.sum() < 2:
        return 1.0
    shares = token_counts / (source_counts @ token_counts)

    def is_too_uniform(exponent: float) -> bool:
        weights = shares**exponent / (source_counts @ shares**exponent)
        entropy = -(source_counts @ (weights * np.log(weights))) / np.log(
            source_counts.sum()
        )
        return (
            entropy > target.entropy
            or target.budget_share * (weights / shares).max() > target.max_epochs
        )

    return _bisect(is_too_uniform)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] for which `predicate` is false, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high


def _compute_quotas(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Return each source's `weight`, its token `quota`, and the number of `epochs` needed to fill it.

    Only the distinct source sizes are collected to the driver. With T tokens in total there are
    fewer than sqrt(2T) distinct positive sizes, regardless of the number of sources.
    """
    totals = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
    size_histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    token_counts, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = choose_exponent(token_counts, source_counts, target)
    weight = F.pow("tokens", exponent) / float(source_counts @ token_counts**exponent)
    # The epsilon prevents floating-point error from rounding down a quota that should be an exact integer.
    quota = floor(
        weight
        * float(target.budget_share * (source_counts @ token_counts))
        * (1 + 1e-14)
    )
    return totals.withColumns(
        {"weight": weight, "quota": quota, "epochs": ceil(quota / col("tokens"))}
    )


def _schedule_block_reads(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Return one row per block read within its source's quota, with its token offset as `start`."""
    block_reads = blocks.join(
        _compute_quotas(blocks, target).filter("epochs > 0"), "source"
    )
    block_reads = block_reads.withColumn(
        "epoch", expr("explode(sequence(0, int(epochs) - 1))")
    )
    sort_key = xxhash64(lit(target.seed), "source", "epoch", "block")
    source_window = Window.partitionBy("source").orderBy("epoch", sort_key, "block")
    start = F.sum("block_tokens").over(source_window) - col("block_tokens")
    return block_reads.withColumn("start", start).filter("start < quota")
