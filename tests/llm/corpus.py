"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "ONE",
    "one\ttwo\x0bthree\x0cfour\rfive",
    "no break space\x85here\x1cor\x00there",
    "Äpfel İstanbul ΣΟΦΟΣ K",
    "äpfel i̇stanbul σοφος k",
    "😀 😀 😀 😀 #*$%&|<>",
    "a b c a b c a b",
    "line\nline\n line\n\n \n \nline\r\n",
    "it's <|endoftext|> they'll 1234",
)


def generate_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"word{rng.randrange(vocab_size)}" for _ in range(num_words)]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's intermediate or output columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in ("row", "odd.name", *column_names))
    )


def write_documents(output_dir: Path, texts: Iterable[str | None]) -> str:
    """Write texts to the `documents` table, assigning them round-robin to three sources and a null source."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": ("a", "b", "c", None)[doc_id % 4],
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), output_dir / "documents.parquet")
    return str(output_dir)
