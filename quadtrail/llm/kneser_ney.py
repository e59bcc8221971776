"""Two interpolated Kneser-Ney bigram models, one per text class, with a shared backoff distribution.

For a class c and a discount D:

    P_c(word | prev) = (N_c(prev, word) - D) / N_c(prev)  +  backoff_c(prev) * P_c(word)
    P_c(word)        = (N_c(word) - D) / N_c              +  backoff_c * P(word)
    P(word)          = (N(word) - D) / N                  +  backoff / vocabulary size

Every N is a continuation count: the number of distinct words that precede an n-gram. A text that is
duplicated a thousand times therefore counts once. The last line pools both classes. An n-gram gets
a class-specific term only if its counts discriminate between the classes; each `backoff` weight is
the probability mass those terms leave over. Rare and neutral n-grams are thus smoothed through the
shared counts and cancel out between the models, instead of outweighing the few discriminative ones.

Inflection and compounding split a word into many forms, each too rare to learn. When a stem (a
prefix shared by several words) is more discriminative than any of those words, both models treat
them as a single word. This also covers forms that never appear in the training data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from quadtrail.llm.columns import bind_once
from quadtrail.sources.scratch import materialize, temporary_tables

CLASSES = ("negative", "positive")

_START_TOKEN = "^"

# Suffix that marks a term as a stem; it never occurs in a token.
_STEM_MARKER = "-"
_MIN_STEM, _MAX_STEM = 3, 10


@dataclass(frozen=True)
class SmoothingConfig:
    """The discount, the model size limits, and the thresholds for treating an n-gram as discriminative.

    A discriminative n-gram is more than `min_ratio` times as frequent in one class, with a G statistic
    of at least `min_evidence` (10.83 corresponds to p = 0.001). Words and stems beyond `max_words` map
    to the unknown word, and bigrams beyond `max_pairs` back off to unigrams. The most discriminative
    terms are kept first, then the most frequent.
    """

    discount: float = 0.75
    min_ratio: float = 4.0
    min_evidence: float = 10.83
    max_words: int = 100_000
    max_pairs: int = 100_000


class ClassLanguageModels:
    """Both class models, built from counts of non-overlapping words and stems and of discriminative bigrams."""

    def __init__(
        self,
        unigrams: pa.Table,
        bigrams: pa.Table,
        totals: Sequence[int],
        discount: float,
    ):
        self.ids = {
            word: word_id
            for word_id, word in enumerate(
                [*unigrams["word"].to_pylist(), _START_TOKEN], 1
            )
        }
        self.size = len(self.ids) + 1
        counts = np.pad(_stack_class_counts(unigrams), ((0, 0), (1, 1)))
        is_discriminative = np.pad(unigrams["evidence"].to_numpy() > 0, 1)
        shared_probs = np.maximum(counts.sum(axis=0) - discount, 0) / max(
            sum(totals), 1
        )
        shared_probs += (1 - shared_probs.sum()) / self.size
        class_probs = (
            is_discriminative
            * np.maximum(counts - discount, 0)
            / np.maximum(totals, 1)[:, None]
        )
        self.word_chances = (
            class_probs + (1 - class_probs.sum(axis=1, keepdims=True)) * shared_probs
        )

        prev_ids, word_ids = (
            np.array(
                [self.ids.get(word, 0) for word in bigrams[column].to_pylist()],
                np.int64,
            )
            for column in ("before", "word")
        )
        in_vocab = (prev_ids > 0) & (word_ids > 0)
        terms = (
            in_vocab
            * np.maximum(_stack_class_counts(bigrams) - discount, 0)
            / np.maximum(_stack_class_counts(bigrams, "all_"), 1)
        )
        self.rests = np.stack(
            [1 - np.bincount(prev_ids, class_terms, self.size) for class_terms in terms]
        )
        keys = prev_ids * self.size + word_ids
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], self.size**2)
        self.pair_terms = np.pad(terms[:, order], ((0, 0), (0, 1)))

    def chances(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return P_c(word | prev) for arrays of word ids, one row per class. Id 0 is the unknown word."""
        probs = self.rests[:, prev_ids] * self.word_chances[:, word_ids]
        keys = prev_ids * self.size + word_ids
        positions = np.searchsorted(self.pair_keys, keys)
        matches = np.flatnonzero(self.pair_keys[positions] == keys)
        probs[:, matches] += self.pair_terms[:, positions[matches]]
        return probs

    def log_likelihoods(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's mean log-likelihood per word under each class, or 0 for an empty text.

        Each text must be the output of `tokenize` joined by spaces.
        """
        tokens = pc.split_pattern(texts, " ")
        encoded = pc.list_flatten(tokens).dictionary_encode()
        word_ids = np.fromiter(
            map(self._id_of, encoded.dictionary.to_pylist()), np.int64
        )[encoded.indices.to_numpy()]
        lengths = pc.list_value_length(tokens).to_numpy()
        starts = np.cumsum(lengths) - lengths
        prev_ids = np.roll(word_ids, 1)
        prev_ids[starts] = self.ids[_START_TOKEN]
        means = (
            np.add.reduceat(np.log(self.chances(prev_ids, word_ids)), starts, axis=1)
            / lengths
        )
        return [
            pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, mean, 0.0))
            for mean in means
        ]

    def _id_of(self, word: str) -> int:
        return self.ids.get(word) or next(
            filter(None, map(self.ids.get, _iter_stems(word))), 0
        )


def tokenize(text: Column) -> Column:
    """Extract lowercase runs of letters and digits. Runs longer than 40 characters are split into several tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]{1,40}+"), 0)


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassLanguageModels:
    """Count the n-grams in `text` per boolean `label` and collect the size-limited models to the driver."""

    def build_trigrams(tokens: Column) -> Column:
        def get_token_or_start(index: Column) -> Column:
            return coalesce(get(tokens, index), lit(_START_TOKEN))

        return transform(
            tokens,
            lambda word, i: struct(
                F.hash(get_token_or_start(i - 2)).alias("context"),
                get_token_or_start(i - 1).alias("before"),
                word.alias("word"),
            ),
        )

    trigrams = examples.select(
        "label", inline(bind_once(tokenize(col("text")), build_trigrams))
    ).distinct()
    with temporary_tables(examples.sparkSession):
        class_counts = [
            count_if(~col("label")).alias("negative"),
            count_if("label").alias("positive"),
        ]
        bigrams = materialize(trigrams.groupBy("before", "word").agg(*class_counts))
        unigrams = materialize(
            bigrams.groupBy("word").agg(
                *(count_if(col(name) > 0).alias(name) for name in CLASSES)
            )
        )
        context_totals = bigrams.groupBy("before").agg(
            *(F.sum(name).alias(f"all_{name}") for name in CLASSES)
        )

        totals = _sum_class_counts(unigrams)
        pooled_count = col("negative") + col("positive")
        g_stat = _g_statistic(totals, smoothing)
        unigrams = unigrams.unionByName(
            _count_stems(unigrams).filter(g_stat > 0)
        ).withColumn("evidence", g_stat)
        ranked_unigrams = unigrams.orderBy(
            desc("evidence"), pooled_count.desc(), F.length("word").desc(), "word"
        )
        top_unigrams = _drop_overlapping_terms(
            ranked_unigrams.limit(smoothing.max_words).toArrow()
        )
        discriminative_bigrams = bigrams.filter(
            _g_statistic(_sum_class_counts(bigrams), smoothing) > 0
        )
        top_bigrams = discriminative_bigrams.orderBy(
            pooled_count.desc(), "before", "word"
        ).limit(smoothing.max_pairs)
        top_bigrams = context_totals.join(broadcast(top_bigrams), "before").toArrow()
        sorted_bigrams = top_bigrams.sort_by(
            [("before", "ascending"), ("word", "ascending")]
        )
        return ClassLanguageModels(
            top_unigrams, sorted_bigrams, totals, smoothing.discount
        )


def _iter_stems(term: str) -> Iterator[str]:
    """Iterate over the stems that are proper prefixes of a word or stem, shortest first."""
    letters = term.removesuffix(_STEM_MARKER)
    return (
        letters[:length] + _STEM_MARKER
        for length in range(_MIN_STEM, min(len(letters), _MAX_STEM + 1))
    )


def _count_stems(unigrams: DataFrame) -> DataFrame:
    """Sum the word counts per stem, dropping stems where a single word accounts for more than half the total."""
    lengths = sequence(lit(_MIN_STEM), least(F.length("word") - 1, lit(_MAX_STEM)))
    stems = transform(
        lengths, lambda length: concat(left("word", length), lit(_STEM_MARKER))
    )
    exploded_df = unigrams.filter(F.length("word") > _MIN_STEM).select(
        explode(stems).alias("word"), *CLASSES
    )
    max_word_count = expr("max(negative + positive) AS commonest")
    counts = exploded_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in CLASSES), max_word_count
    )
    return counts.filter("2 * commonest <= negative + positive").drop("commonest")


def _drop_overlapping_terms(ranked_terms: pa.Table) -> pa.Table:
    """Keep terms in rank order, dropping any that extend an already selected stem or are a stem of a selected term."""
    selected_terms = set()
    blocked_stems = set()
    keep_mask = np.zeros(len(ranked_terms), bool)
    for i, term in enumerate(ranked_terms["word"].to_pylist()):
        if term not in blocked_stems and selected_terms.isdisjoint(_iter_stems(term)):
            selected_terms.add(term)
            blocked_stems.update(_iter_stems(term))
            keep_mask[i] = True
    return ranked_terms.filter(keep_mask)


def _sum_class_counts(counts: DataFrame) -> list[int]:
    return [
        total or 0 for total in counts.agg(*(F.sum(name) for name in CLASSES)).first()
    ]


def _g_statistic(totals: Sequence[int], smoothing: SmoothingConfig) -> Column:
    """Compute the G statistic for an n-gram being more than `min_ratio` times as frequent in one class.

    Values below `min_evidence` are returned as 0.
    """
    if not all(totals):
        return lit(0.0)

    def one_sided_g(count: Column, other_count: Column, odds: float) -> Column:
        expected_share = odds / (1 + odds)
        total = count + other_count
        terms = [
            when(n > 0, n * log(n / (total * p))).otherwise(0)
            for n, p in ((count, expected_share), (other_count, 1 - expected_share))
        ]
        statistic = 2 * (terms[0] + terms[1])
        return when(
            (count > total * expected_share) & (statistic >= smoothing.min_evidence),
            statistic,
        ).otherwise(0.0)

    negative, positive = map(col, CLASSES)
    min_ratio = smoothing.min_ratio
    class_ratio = totals[1] / totals[0]
    return one_sided_g(positive, negative, min_ratio * class_ratio) + one_sided_g(
        negative, positive, min_ratio / class_ratio
    )


def _stack_class_counts(counts: pa.Table, prefix: str = "") -> np.ndarray:
    return np.stack([counts[prefix + name].to_numpy() for name in CLASSES]).astype(
        float
    )
