"""Column expressions for words and lines, and helpers for passing input columns through a job."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds. Empty text gives a single empty line."""
    return split(text, "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def content_key(*columns: Column | str) -> Column:
    """Build a non-null key that distinguishes rows by a hash of `columns`, even if `doc_id` is duplicated or null."""
    return concat_ws(":", "doc_id", F.hex(xxhash64(*columns)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside an array function."""
    return transform(array(value), func)[0]


def pack(df: DataFrame, **work_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `work_columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in work_columns.items())
    )


def unpack(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns from `row` and append `results`. A result overwrites a column of the same name."""
    inputs = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            inputs | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )
