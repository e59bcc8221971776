"""Split a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose hash starts with its bit prefix. All documents start in one
bucket, and a bucket is split on the next bit only if it exceeds the size limit. The leaf buckets
are the shards. A document's shard therefore depends only on its id and the shard directory, and as
the corpus grows, a document moves only if its own shard is split.

A prefix is encoded as an integer: a leading 1 bit followed by the prefix bits. The empty prefix is
therefore 1, and the children of bucket n are 2n and 2n + 1.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quadtrail.llm.columns import pack, unpack, text_or_empty
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.sources.files import escape_glob
from quadtrail.sources.scratch import keeps_only_result, materialize

HASH_BITS = 62

# Each pass over the document sizes goes this many bits deeper than perfectly even splits would need.
_SPARE_BITS = 3


@keeps_only_result
def build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per non-empty `shard` with `depth` in bits, `documents`, `n_bytes` of UTF-8 text and `oversized`.

    `max_bytes` is inclusive. A shard is oversized only if it cannot be split, because it holds a
    single text above the limit or rows with the same `doc_id`. A row with a null `doc_id` is hashed
    by its text, and null text counts as zero bytes. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    pending = materialize(
        docs.select(
            _full_hash_prefix().alias("hash"),
            octet_length(text_or_empty()).alias("n_bytes"),
        )
    )
    largest_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    resolved_depth = -1
    shard_dfs = []
    while largest_bytes is not None:
        depth = min(
            resolved_depth
            + _SPARE_BITS
            + math.ceil(math.log2(max(largest_bytes / max_bytes, 1))),
            HASH_BITS,
        )
        buckets = materialize(
            _split_buckets(pending, resolved_depth + 1, depth, max_bytes)
        )
        shard_dfs.append(buckets.filter("NOT split"))
        buckets_to_split = buckets.filter(f"split AND depth = {depth}")
        largest_bytes = buckets_to_split.agg(F.max("n_bytes")).first()[0]
        resolved_depth = depth
        if largest_bytes is not None:
            bucketed = pending.withColumn("shard", _prefix_at_depth("hash", depth))
            pending = materialize(
                skew_safe_join(
                    bucketed, buckets_to_split.select("shard"), ["shard"], "left_semi"
                )
            )
    return (
        union_by_name(shard_dfs)
        .drop("split")
        .withColumn("oversized", col("n_bytes") > max_bytes)
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add a `shard` column, replacing any existing one. Each shard's rows end up in a single partition.

    The directory is indexed by its leading hash bits, using no more bits than its shortest prefix,
    and each of these slots gets its own partition. One shuffle of the documents therefore serves
    both the lookup and a later write. A document that matches no shard in the directory, as a new
    one might, gets null.
    """
    min_depth, n_shards = directory.agg(F.min("depth"), count("*")).first()
    slot_bits = min(min_depth or 0, n_shards.bit_length())
    slot = expr(f"int(shiftright(shard, depth - {slot_bits})) AS slot")
    slots = directory.groupBy(slot).agg(
        collect_list(struct("shard", "depth")).alias("entries")
    )
    packed = pack(docs, hash=_full_hash_prefix()).withColumn(
        "slot", _prefix_at_depth("hash", slot_bits).cast("int")
    )
    packed, slots = (df.repartitionById(2**slot_bits, "slot") for df in (packed, slots))
    matching_shard = expr(
        f"get(filter(entries, entry -> entry.shard = shiftright(hash, {HASH_BITS} - entry.depth)), 0).shard"
    )
    return unpack(packed.join(slots, "slot", "left"), shard=matching_shard)


def write_shards(docs: DataFrame, output_path: str, max_bytes: int) -> DataFrame:
    """Write each shard as one Parquet file under `<output_path>/shard=<n>`, and return the written documents.

    `output_path` must not already exist. The shard directory is written last, to `<output_path>/_directory`.
    """
    directory = build_shard_directory(docs, max_bytes)
    assigned = assign_shards(docs, directory)
    assigned.sortWithinPartitions("shard", "doc_id").write.parquet(
        output_path, partitionBy="shard"
    )
    directory.write.parquet(f"{output_path}/_directory")
    return docs.sparkSession.read.schema(assigned.schema).parquet(
        escape_glob(output_path)
    )


def _full_hash_prefix() -> Column:
    hashed = xxhash64(coalesce(col("doc_id").cast("string"), text_or_empty()))
    return shiftrightunsigned(hashed, 64 - HASH_BITS) + 2**HASH_BITS


def _prefix_at_depth(full_prefix: str, depth: int) -> Column:
    return shiftright(full_prefix, HASH_BITS - depth)


def _split_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that splitting creates from `min_depth` to `max_depth`, and whether each is `split` again."""
    size_aggs = [
        F.sum("documents").alias("documents"),
        F.sum("n_bytes").alias("n_bytes"),
    ]
    hash_range_aggs = [
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    doc_stats = doc_sizes.selectExpr(
        "hash", "n_bytes", "1L AS documents", "hash AS least", "hash AS greatest"
    )
    deepest_buckets = doc_stats.groupBy(
        _prefix_at_depth("hash", max_depth).alias("cell")
    ).agg(*size_aggs, *hash_range_aggs)
    exploded = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = exploded.groupBy(
        expr(f"shiftright(cell, {max_depth} - depth) AS shard"), "depth"
    ).agg(*size_aggs, *hash_range_aggs)

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    by_parent = Window.partitionBy(shiftright("shard", 1))
    parent_is_split = should_split(
        F.sum("n_bytes").over(by_parent),
        F.min("least").over(by_parent),
        F.max("greatest").over(by_parent),
    )
    is_split = should_split(col("n_bytes"), col("least"), col("greatest"))
    reachable = buckets.withColumn(
        "reached", parent_is_split | (col("depth") == 0)
    ).filter("reached")
    return reachable.select(
        "shard", "depth", "documents", "n_bytes", is_split.alias("split")
    )
