"""Byte-level BPE encoding and decoding of a corpus, with long texts encoded in parallel across tasks.

Short texts are encoded without a shuffle. Long texts are repeatedly halved, ignoring word
boundaries, until the parts are short enough. These leaves are distributed across the cluster,
encoded, and then merged bottom-up by `Vocabulary.join`. The resulting ids are identical to those
from encoding the whole text at once.

`token_ids` are serialized as little-endian unsigned 32-bit integers, the format that training data
loaders memory-map: `numpy.frombuffer(token_ids, "<u4")`.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    format_string,
    length,
    log2,
    posexplode,
    regexp_extract_all,
    struct,
    xxhash64,
)

from quadtrail.llm.batches import map_column
from quadtrail.llm.columns import pack, unpack, text_or_empty
from quadtrail.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from quadtrail.sources.files import read_text

# Sentinel that delimits the token ids of adjacent leaves; no vocabulary has an id this large.
_LEAF_SEPARATOR = np.iinfo(TOKEN_DTYPE).max


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a `tokenizers` JSON file from any file system Spark can read. It is shipped to executors with the job."""
    return Vocabulary(read_text(spark, path))


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = ("doc_id",),
    max_leaf_chars: int = 2**14,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document and return the passthrough columns in `carry`, `token_ids` and `n_tokens`.

    With `round_trip`, the same pass also decodes the ids into `decoded`. Null text is treated as
    empty and produces no ids. Passthrough columns may be null, and are overwritten by result columns
    of the same name. Duplicate rows are preserved, and empty input gives empty output. Only texts
    longer than `max_leaf_chars` characters are shuffled; this threshold does not affect the result.
    """
    if max_leaf_chars < 1:
        raise ValueError("a leaf must hold at least one character")

    def to_result_arrays(encodings: list[np.ndarray]) -> list[pa.Array]:
        decoded = (
            [pa.array(map(vocabulary.decode, encodings), pa.string())]
            if round_trip
            else []
        )
        return [
            _serialize_encodings(encodings),
            pa.array(map(len, encodings), pa.int64()),
            *decoded,
        ]

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        return to_result_arrays([vocabulary.encode(text) for text in texts.to_pylist()])

    def merge_leaves(leaf_ids: pa.Array) -> list[pa.Array]:
        return to_result_arrays(
            [
                vocabulary.concatenate(_split_at_separators(ids))
                for ids in leaf_ids.to_pylist()
            ]
        )

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    packed_df = docs.select(struct(*carry).alias("row"), text_or_empty().alias("text"))
    is_long = length("text") > max_leaf_chars
    short_df = map_column(packed_df.filter(~is_long), "text", encode_texts, schema)
    leaves_df = _encode_leaves(
        packed_df.filter(is_long), vocabulary.encode, max_leaf_chars
    )
    encoded_df = short_df.unionByName(
        map_column(leaves_df, "seamed", merge_leaves, schema)
    )
    return unpack(encoded_df, **{name: col(name) for name in encoded_df.columns[1:]})


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return all columns, with `text` decoded from `token_ids`. Special tokens are kept; null ids give empty text."""

    def decode(serialized_ids: pa.Array) -> list[pa.Array]:
        encodings = (
            np.frombuffer(ids or b"", TOKEN_DTYPE) for ids in serialized_ids.to_pylist()
        )
        return [pa.array(map(vocabulary.decode, encodings), pa.string())]

    return unpack(
        map_column(pack(df, ids=col("token_ids")), "ids", decode, "text string"),
        text=col("text"),
    )


def _encode_leaves(
    df: DataFrame, encode: Callable[[str], np.ndarray], max_leaf_chars: int
) -> DataFrame:
    """Return each row with its leaves' token ids, in order and separator-delimited. Duplicates are encoded once."""
    leaves_df = df.select(
        "row",
        xxhash64("text").alias("hash"),
        posexplode(_split_into_leaves(col("text"), max_leaf_chars)),
    )
    deduped_df = leaves_df.groupBy("row", "hash", "pos", "col").agg(
        count("*").alias("repeats")
    )
    encoded_df = map_column(
        deduped_df,
        "col",
        lambda texts: [_serialize_encodings(map(encode, texts.to_pylist()))],
        "ids binary",
    )
    delimited_ids = expr(
        f"listagg(ids, X'{_LEAF_SEPARATOR:X}') WITHIN GROUP (ORDER BY pos) AS seamed"
    )
    aggregated_df = encoded_df.groupBy("row", "hash", "repeats").agg(delimited_ids)
    return aggregated_df.selectExpr(
        "row", "seamed", "explode(sequence(1, repeats))"
    ).select("row", "seamed")


def _split_into_leaves(text: Column, max_leaf_chars: int) -> Column:
    """Split the text into a power-of-two number of roughly equal parts of at most `max_leaf_chars` characters."""
    num_leaves = F.pow(2, ceil(log2(length(text) / max_leaf_chars)))
    return regexp_extract_all(
        text, format_string("(?s).{1,%d}+", ceil(length(text) / num_leaves)), 0
    )


def _serialize_encodings(encodings: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([ids.tobytes() for ids in encodings], pa.binary())


def _split_at_separators(delimited_ids: bytes) -> list[np.ndarray]:
    ids = np.frombuffer(delimited_ids, TOKEN_DTYPE)
    return [
        leaf[leaf != _LEAF_SEPARATOR]
        for leaf in np.split(ids, np.flatnonzero(ids == _LEAF_SEPARATOR))
    ]
