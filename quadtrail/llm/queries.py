"""Corpus jobs with their default settings. Each takes a SparkSession and a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from quadtrail.llm.bpe import encode_documents, load_vocabulary
from quadtrail.llm.columns import text_or_empty
from quadtrail.llm.language import fit_profiles, identify_language
from quadtrail.llm.line_dedup import drop_frequent_lines
from quadtrail.llm.mixing import MixTarget, mix_sources
from quadtrail.llm.near_dedup import find_near_duplicate_groups
from quadtrail.llm.neighbours import find_nearest_neighbours
from quadtrail.llm.pii import pseudonymise
from quadtrail.llm.quality import evaluate_quality
from quadtrail.llm.sharding import write_shards
from quadtrail.llm.similarity import JaccardSimilarity
from quadtrail.llm.toxicity import fit_toxicity, score_toxicity
from quadtrail.llm.vocabulary import Vocabulary
from quadtrail.sources.files import escape_glob

SHARD_BYTES = 32 * 2**20
TRAINING_MIX = MixTarget(entropy=0.98, max_epochs=4.0, budget_share=0.8)

# This key is public, so anyone can reverse pseudonyms generated with it. Pass your own for real data.
EXAMPLE_KEY = "example key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from `tokenizer_dir`, or the local path in `TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return load_vocabulary(spark, f"{vocab_dir}/byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, load_standard_vocabulary(spark, tokenizer_dir), round_trip=True
    )
    return encoded.select("doc_id", "n_tokens", *token_checksums())


def token_checksums() -> list[Column]:
    """Return SHA-256 checksum columns for `token_ids` and `decoded`."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=2),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return per-document line counts and a checksum of what remains."""
    cleaned = drop_frequent_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY
) -> DataFrame:
    """Return each document's text with its PII pseudonymised, along with what was replaced."""
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    )


def training_mix(
    spark: SparkSession, data_dir: str, target: MixTarget = TRAINING_MIX
) -> DataFrame:
    """Sample a training mix with rebalanced sources, returning one row each time a document is sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, target).select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "position"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of a fifth of the documents are held out to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language. A third of the documents are held out to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
