"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or language in rank order. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own. See Cavnar
and Trenkle, "N-Gram-Based Text Categorization", 1994.

A word is a run of Unicode letters, lowercased and padded with a space on both sides. Its n-grams
are its substrings of one to three characters, excluding a single space. Frequency ties are broken
by code point.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quadtrail.llm.batches import (
    map_column,
    split_batches,
    positions_in_runs,
    find_run_starts,
)
from quadtrail.llm.columns import text_or_empty
from quadtrail.operators.ranking import top_per_key

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 2**20

# An n-gram is bit-packed as three symbols, with its group id (text or language index) in the high bits.
_SYMBOL_BITS = 18
_NGRAM_BITS = 3 * _SYMBOL_BITS
_SPACE_SYMBOL = 1

# Number of characters whose n-grams are sorted at once. Bounds working memory regardless of text length.
_WINDOW_SIZE = 2**19

# Sorted distinct keys and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


class _Alphabet:
    """Maps the space and all letters to symbol ids in code point order, starting at 1; 0 pads short n-grams."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        letters = code_points[np.char.isalpha(code_points.view("U1"))]
        self.code_points = np.concatenate([[0, ord(" ")], letters]).astype(np.uint32)
        self.symbols = np.full(len(code_points), _SPACE_SYMBOL, np.int64)
        self.symbols[letters] = np.arange(2, len(self.code_points))

    def count(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams per group. Return the group ids, packed n-grams and counts, sorted by group and n-gram."""
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(text) + 1 for text in lowered])
        group_bits = group_ids.astype(np.int64) << _NGRAM_BITS
        window_counts = (
            _count_ngrams(
                self.symbols[code_points[start : start + _WINDOW_SIZE + 2]],
                np.repeat(
                    group_bits,
                    np.diff(
                        np.clip(ends, start, start + _WINDOW_SIZE + 1), prepend=start
                    ),
                ),
            )
            for start in range(0, len(code_points), _WINDOW_SIZE)
        )
        keys, counts = reduce(_merge_counts, window_counts)
        return keys >> _NGRAM_BITS, keys & 2**_NGRAM_BITS - 1, counts

    def spell(self, packed: np.ndarray) -> np.ndarray:
        """Decode packed n-grams to strings."""
        symbols = (
            packed[:, None] >> np.array([2 * _SYMBOL_BITS, _SYMBOL_BITS, 0])
            & 2**_SYMBOL_BITS - 1
        )
        return self.code_points[symbols].view("U3").ravel()

    def pack(self, ngrams: list[str]) -> np.ndarray:
        """Encode n-gram strings as packed integers; the inverse of `spell`."""
        code_points = np.array(ngrams, "U3").view(np.uint32).reshape(-1, 3)
        return _pack_ngram(*(self.symbols[code_points] * (code_points > 0)).T)


class _LanguageClassifier:
    """Scores texts against every language profile and returns the best match."""

    def __init__(self, profiles: pa.Table, size: int):
        self.profiles = profiles
        self.size = size
        self.languages = sorted(set(profiles["lang"].to_pylist()))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        text_ids, ngrams, counts = self._alphabet.count(texts, np.arange(len(texts)))
        order = np.argsort((text_ids << 32) - counts, kind="stable")
        ranks = positions_in_runs(text_ids) + 1
        in_profile = ranks <= self.size
        text_ids = text_ids[in_profile]
        ngrams = ngrams[order[in_profile]]
        ranks = ranks[in_profile]

        # Score by similarity (maximum penalty minus rank distance), so n-grams missing from a profile contribute 0.
        profile_ngrams, lang_ids, profile_ranks = self._entries
        starts = np.searchsorted(profile_ngrams, ngrams)
        ends = np.searchsorted(profile_ngrams, ngrams, side="right")
        ngram_idx = np.repeat(np.arange(len(ngrams)), ends - starts)
        entry_idx = starts[ngram_idx] + positions_in_runs(ngram_idx)
        num_labels = len(self.languages) + 1
        similarity = self.size - np.abs(ranks[ngram_idx] - profile_ranks[entry_idx])
        scores = np.bincount(
            text_ids[ngram_idx] * num_labels + lang_ids[entry_idx],
            similarity,
            len(texts) * num_labels,
        ).reshape(-1, num_labels)
        max_scores = np.bincount(text_ids, minlength=len(texts)) * self.size
        best_lang_ids = np.where(
            max_scores > 0, scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        return [
            labels.take(best_lang_ids),
            pa.array(scores.max(axis=1) / np.maximum(max_scores, 1), pa.float64()),
        ]

    @cached_property
    def _alphabet(self) -> _Alphabet:
        return _Alphabet()

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The packed n-gram, language index and rank of every profile row, sorted by n-gram."""
        ngrams = self._alphabet.pack(self.profiles["ngram"].to_pylist())
        lang_ids = pc.index_in(
            self.profiles["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()
        order = np.argsort(ngrams)
        return ngrams[order], lang_ids[order], self.profiles["rank"].to_numpy()[order]


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `size` most frequent `ngram`s per `lang` with their 1-based `rank`, counted over the full texts.

    Rows with a null `lang` or `text` are ignored, and duplicate rows are counted each time they occur.
    """

    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = _Alphabet()
        for chunk in split_batches(batches, "text"):
            languages = chunk["lang"].dictionary_encode()
            lang_ids, ngrams, counts = alphabet.count(
                chunk["text"], languages.indices.to_numpy()
            )
            columns = [
                languages.dictionary.take(lang_ids),
                pa.array(alphabet.spell(ngrams), pa.string()),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "ngram", "times"])

    labeled_df = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    counts_df = labeled_df.mapInArrow(
        count_batch_ngrams, "lang string, ngram string, times long"
    )
    counts_df = counts_df.groupBy("lang", "ngram").agg(F.sum("times").alias("times"))
    return top_per_key(
        counts_df, ["lang"], [desc("times"), "ngram"], size, "rank"
    ).drop("times")


def identify_language(
    docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each document, using only its full text and without a shuffle.

    An n-gram's out-of-place distance is the difference between its document and language ranks, or
    `size` if it is missing from the language profile. The score is 1 minus the mean distance as a
    fraction of `size`. Ties go to the language that sorts first. Text that is null or has no letters
    gets `und` with score 0, as does all text if there are no profiles. Duplicate rows are preserved,
    and empty input gives empty output. The profiles are shipped to every task, so more than
    `MAX_PROFILE_ROWS` rows raises a `ValueError`.
    """
    profile_table = (
        profiles.filter(col("rank") <= size).limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(profile_table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have more than {MAX_PROFILE_ROWS} rows; does `lang` hold languages?"
        )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return map_column(
        texts_df,
        "text",
        _LanguageClassifier(profile_table, size),
        "lang_pred string, score double",
    )


def _count_ngrams(symbols: np.ndarray, group_bits: np.ndarray) -> _NgramCounts:
    """Count the n-grams around each letter, keyed by its group. The first and last symbols are context only."""
    idx = np.flatnonzero(symbols[1:-1] != _SPACE_SYMBOL) + 1
    left = symbols[idx - 1]
    letter = symbols[idx]
    right = symbols[idx + 1]
    group = group_bits[idx]
    unigram = group | _pack_ngram(letter)
    bigram = group | _pack_ngram(left, letter)
    keys = np.concatenate(
        [
            unigram,
            unigram | _pack_ngram(0, right),
            bigram[left == _SPACE_SYMBOL],
            bigram | right,
        ]
    )
    keys.sort()
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _merge_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    keys, inverse = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([one[1], other[1]])).astype(
        np.int64
    )


def _pack_ngram(
    first: np.ndarray | int, second: np.ndarray | int = 0, third: np.ndarray | int = 0
) -> np.ndarray:
    return first << 2 * _SYMBOL_BITS | second << _SYMBOL_BITS | third
