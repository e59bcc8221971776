"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last return the `documents` columns and pass through any extra columns, regardless
of name. Every stage processes text of any length without truncation, accepts nulls in any column,
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quadtrail.llm.bpe import encode_documents
from quadtrail.llm.columns import pack, unpack
from quadtrail.llm.line_dedup import drop_frequent_lines
from quadtrail.llm.mixing import mix_sources
from quadtrail.llm.near_dedup import drop_near_duplicates
from quadtrail.llm.quality import filter_by_quality
from quadtrail.llm.queries import (
    TRAINING_MIX,
    read_corpus_table,
    load_standard_vocabulary,
    token_checksums,
)
from quadtrail.sources.scratch import keeps_only_result, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources in which most documents fail the quality rules.

    Null and empty texts are dropped. Thresholds are inclusive, and a document with no source is
    evaluated individually. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` for modified texts.

    All rows are kept, even if their text becomes empty. Null and empty texts are unchanged, and each
    duplicate row counts toward line frequency.
    """
    cleaned = drop_frequent_lines(pack(docs, doc_id=col("doc_id"), text=col("text")))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack(cleaned, text=col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents with at least 80% five-word shingle similarity.

    Rows with no words or no ID are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within a budget of 80% of the tokens, returning one row each time a document is sampled.

    Null and empty texts are never sampled. A null source is treated as its own source, and duplicate
    rows are treated as separate documents.
    """
    packed = pack(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))
    return unpack(mix_sources(packed, TRAINING_MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with checksums of the IDs and of the decoded text.

    Null and empty texts produce no tokens, duplicate rows are preserved, and extra columns are dropped.
    """
    encoded = encode_documents(
        docs,
        load_standard_vocabulary(spark),
        carry=("doc_id", "lang", "source"),
        round_trip=True,
    )
    return encoded.select(
        "doc_id", "n_tokens", *token_checksums(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", draw_training_mix),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing results as Parquet between stages."""
    return _apply_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
