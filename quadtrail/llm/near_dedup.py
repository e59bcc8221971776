"""Near-duplicate document clustering by LSH banding of SetSketch registers.

1. Every text is sketched before any shuffle, and exact duplicates are removed by digest.
2. Texts that match in a band of registers share a bucket.
3. Every member of a bucket is compared with its leader, the minimum ID. This connects most
   duplicates at a cost linear in the size of their group.
4. Within each bucket, all pairs that are not yet connected are compared, so no edge is missed.
   A large group fills a bucket in every band, so other documents are compared with it once
   rather than once per band.

Each comparison is a likelihood test on the two sketches, followed by the exact similarity for the
pairs that pass. Comparisons run in tiles of bounded size, however large a bucket is. Texts are
shuffled only to the tiles that need them, and no tile emits more edges than it has documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    expr,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
)

from quadtrail.llm.batches import map_column
from quadtrail.llm.columns import pack, unpack, text_or_empty
from quadtrail.llm.components import find_connected_components, relabel
from quadtrail.llm.setsketch import REGISTER_DTYPE
from quadtrail.llm.similarity import JaccardSimilarity
from quadtrail.operators.joins import skew_safe_join
from quadtrail.sources.scratch import keeps_only_result, materialize

# A document takes one slot in a block per this many shingles, which bounds the memory of a tile.
_SHINGLES_PER_SLOT = 2048


@keeps_only_result
def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 128,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum `doc_id` in the connected component, and that document is the one
    kept. The similarity threshold is inclusive. A text that is null or has no words has an empty
    shingle set and matches nothing. A row with a null `doc_id` also matches nothing, and is kept.
    Rows that share a `doc_id` are treated as duplicates of one document and each get its result.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    `block_size` is the number of documents on one side of a tile; it doesn't affect the result.
    """
    docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    sketched_docs = _add_sketches(docs.select("doc_id", digest, "text"), similarity)
    distinct_docs = materialize(
        sketched_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            any_value("n_shingles").alias("n_shingles"),
            any_value(_band_keys(similarity)).alias("buckets"),
        )
    )
    labels = _cluster_distinct_documents(
        distinct_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
        docs,
        similarity,
        block_size,
    )

    groups = relabel(
        distinct_docs.selectExpr("digest", "n_shingles", "doc_id AS least_id"),
        "least_id",
        labels,
    )
    labelled_docs = skew_safe_join(
        materialize(docs.select("doc_id", digest)), groups, ["digest"]
    )
    component_id = expr("if(n_shingles > 0 AND doc_id IS NOT NULL, least_id, doc_id)")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` keeps, one per group, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return unpack(
        pack(docs, doc_id=col("doc_id")).join(duplicate_ids, "doc_id", "left_anti")
    )


def _add_sketches(
    docs: DataFrame, similarity: JaccardSimilarity, column: str = "text"
) -> DataFrame:
    return map_column(
        docs, column, similarity.summarise, "n_shingles long, registers binary"
    )


def _band_keys(similarity: JaccardSimilarity) -> Column:
    band_bytes = similarity.band_width * REGISTER_DTYPE.itemsize
    key_exprs = (
        f"xxhash64(substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    return expr(f"array({', '.join(key_exprs)})")


def _cluster_distinct_documents(
    distinct_docs: DataFrame,
    docs: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
) -> DataFrame:
    """Return the `find_connected_components` labels for documents whose texts are all distinct."""
    slots_expr = f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS places"
    banded_docs = distinct_docs.selectExpr(
        "doc_id", slots_expr, "posexplode(buckets) AS (band, bucket)"
    )
    buckets = banded_docs.groupBy("band", "bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1"))
    members = materialize(
        skew_safe_join(banded_docs, shared_buckets, ["band", "bucket"])
    )

    texts = docs.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).groupBy("doc_id")
    texts = texts.agg(F.min("text").alias("text")).withColumn("copy", col("text"))
    candidates = materialize(_add_sketches(texts, similarity, "copy"))

    members_by_leader = members.selectExpr(
        "0 AS band",
        "leader AS bucket",
        "doc_id",
        "places",
        "doc_id AS component",
        "bigint(doc_id != leader) AS party",
    )
    labels = find_connected_components(
        _find_similar_pairs(
            materialize(members_by_leader.distinct()),
            candidates,
            similarity,
            block_size,
        )
    )

    non_leaders = members.filter("size > 2 AND doc_id != leader")
    non_leaders = non_leaders.selectExpr(
        "band", "bucket", "doc_id", "places", "doc_id AS component"
    )
    unresolved_members = _regroup_unresolved_buckets(
        materialize(relabel(non_leaders, "component", labels))
    )
    return find_connected_components(
        _find_similar_pairs(unresolved_members, candidates, similarity, block_size),
        known=labels,
    )


def _regroup_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Regroup the buckets that span several components, so that each cross-component pair still shares a bucket.

    A bucket's largest component moves to one dedicated bucket, to which the other members are replicated.
    """
    component_sizes = members.groupBy("band", "bucket", "component").count()
    largest = min_by("component", struct(-col("count"), "component")).alias("largest")
    unresolved_buckets = (
        component_sizes.groupBy("band", "bucket")
        .agg(largest, count("*").alias("components"))
        .filter("components > 1")
    )
    assignments = skew_safe_join(
        members, materialize(unresolved_buckets), ["band", "bucket"]
    ).selectExpr(
        "doc_id",
        "places",
        "component",
        """stack(2, 0, largest, bigint(component = largest),
                    band, bucket, nullif(component, largest)) AS (band, bucket, party)""",
    )
    return materialize(assignments.filter("party IS NOT NULL").distinct())


def _find_similar_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
) -> DataFrame:
    """Return edges that connect all similar members of each bucket that have different `party` values."""
    tile_keys = ["band", "bucket", "low", "high"]
    tiles = materialize(_assign_tiles(members, block_size))
    sketches = skew_safe_join(tiles, candidates.drop("text"), ["doc_id"])
    screened = sketches.groupBy(*tile_keys).applyInArrow(
        lambda table: similarity.screen(table), sketches.schema.toNullable()
    )
    texts = skew_safe_join(
        screened, candidates.select("doc_id", "text"), ["doc_id"], sample_from=tiles
    )
    return texts.groupBy(*tile_keys).applyInArrow(
        lambda table: similarity.verify(table), "one long, other long"
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each bucket's members into blocks, and replicate them to one tile (`low`, `high`) per pair of blocks.

    The last blocks are reserved for the bucket's largest `party`, and no tile pairs two of those. A
    very large group that is already connected is therefore compared only with the few members outside it.
    """
    party_sizes = members.groupBy("band", "bucket", "party").agg(
        F.sum("places").alias("places")
    )
    layout = party_sizes.groupBy("band", "bucket").agg(
        max_by("party", struct("places", "party")).alias("largest"),
        ceil(F.max("places") / block_size).alias("inner_blocks"),
        ceil((F.sum("places") - F.max("places")) / block_size).alias("outer_blocks"),
    )
    members_with_layout = skew_safe_join(
        members, materialize(layout.filter("outer_blocks > 0")), ["band", "bucket"]
    )
    block_pairs = members_with_layout.selectExpr(
        "*",
        "if(party = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),"
        " pmod(xxhash64(doc_id), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(party = largest, 0, inner_blocks) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "band",
        "bucket",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "doc_id",
        "component",
        "party",
    )
