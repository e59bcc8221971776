"""Quality rules for documents, and verdicts on the hosts that they come from.

A host whose documents mostly break the rules is rejected as a whole, which also catches those of
its documents that slip past them. Its failure rate is first shrunk towards the rate of hosts in
general, so that a few bad pages cannot condemn a small host. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_parse_url,
    when,
)

from quadtrail.llm.columns import (
    WORD_PATTERN,
    content_key,
    bind_once,
    split_lines,
    pack,
    unpack,
    text_or_empty,
    split_words,
)
from quadtrail.operators.joins import skew_safe_join
from quadtrail.sources.scratch import keeps_only_result, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """SQL conditions on the columns of `measure_documents` under which a document fails.

    Breaking a `base` rule rejects the document. Breaking any rule, `signals` included, counts
    against its host, which is rejected if its shrunk rate is above `max_host_rate`.
    """

    base: Sequence[str] = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
    signals: Sequence[str] = (
        "10 * n_symbols > n_words",
        "10 * n_dup_lines > 3 * n_lines",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    )
    max_host_rate: float = 0.5
    max_prior_documents: float = 1000.0


class BetaPrior(NamedTuple):
    """The failure rate expected of an unseen host, and how many documents that expectation is worth."""

    mean: float
    strength: float


@keeps_only_result
def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per document: its measures, `base_failed`, `kept`, and its host's `host_rate` and `host_rejected`.

    A null or empty text has no words and fails. A document with a null host is judged on its own
    and has a null `host_rate`. A rate equal to the limit passes. Repeated rows each count and
    each get a result, and an empty table gives an empty one. Other columns are ignored.
    """
    measured = materialize(
        compute_quality_metrics(docs, host).withColumn(
            "base_failed", _any_of(rules.base)
        )
    )
    failures = count_if(_any_of([*rules.base, *rules.signals])).alias("failures")
    hosts = (
        measured.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), failures)
    )
    hosts = materialize(hosts)
    prior = fit_prior(hosts, rules.max_prior_documents)
    shrunk = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    judged = skew_safe_join(
        measured, hosts.select("host", shrunk.alias("host_rate")), ["host"], "left"
    )
    rejected = coalesce(col("host_rate") > rules.max_host_rate, lit(False))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~rejected).alias("kept"),
        "n_lines",
        "host",
        "host_rate",
        rejected.alias("host_rejected"),
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns, also if ids are null or shared."""
    rows = pack(
        docs, doc_id=content_key("text", host), text=col("text"), host=_to_column(host)
    )
    rejected = evaluate_quality(rows, "host", rules).filter("NOT kept").select("doc_id")
    return unpack(rows.join(rejected, "doc_id", "left_anti"))


def compute_quality_metrics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Each document's `doc_id`, `host` and the counts that the rules look at, without a shuffle.

    `word_chars` counts the code points in words, and `n_symbols` the characters of `SYMBOL`.
    `n_lines` counts the lines that hold a word, and `n_dup_lines` those of them that equal an
    earlier line. `n_repeat_words` counts the words covered by a three-word window that the text
    holds more than once. A text of n words takes O(n log n) time.
    """
    text = text_or_empty()
    parts = docs.select(
        "doc_id",
        _to_column(host).alias("host"),
        split_words(text).alias("words"),
        F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(col("words"), _count_repeated_words),
    }
    return parts.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def extract_host(url: Column | str) -> Column:
    """A URL's host in lower case and without a leading `www.`; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def fit_prior(hosts: DataFrame, max_strength: float) -> BetaPrior:
    """Fit a beta distribution to the true rates behind each host's `failures` among its `documents`.

    This is the method of moments for clusters of unequal size: the analysis-of-variance estimate
    of the correlation within hosts, which for a beta prior is 1 / (strength + 1). The strength
    lies between 1 and `max_strength`, which it takes if hosts differ no more than by chance.
    """
    sums = (
        "1",
        "documents",
        "failures",
        "pow(documents, 2)",
        "pow(failures, 2) / documents",
    )
    count, total, failed, squares, explained = hosts.selectExpr(
        *(f"coalesce(sum({x}), 0)" for x in sums)
    ).first()
    mean = failed / total if total else 0.0
    if not 1 < count < total:
        return BetaPrior(mean, max_strength)
    between = (explained - failed * mean) / (count - 1)
    within = (failed - explained) / (total - count)
    if between <= within:
        return BetaPrior(mean, max_strength)
    typical_size = (total - squares / total) / (count - 1)
    return BetaPrior(
        mean, min(max(typical_size * within / (between - within), 1.0), max_strength)
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _any_of(conditions: Sequence[str]) -> Column:
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words in repeated windows.

    A sort of plain numbers, each a window's hash above its position, finds the few windows that
    share a hash. Only those are then compared by their words, so a collision changes nothing.
    """

    def window(start: Column) -> list[Column]:
        return [
            all_words[start + offset] if offset else all_words[start]
            for offset in range(REPEAT_WINDOW)
        ]

    def spelt_out(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)
    hashed = transform(
        starts, lambda start: shiftleft(F.hash(*window(start)).cast("long"), 32) + start
    )
    suspects = _filter_duplicate_keys(hashed, lambda entry: shiftright(entry, 32))
    repeated = _filter_duplicate_keys(
        transform(suspects, spelt_out), lambda entry: entry["words"]
    )
    covered = transform(
        repeated,
        lambda entry: sequence(entry["start"], entry["start"] + (REPEAT_WINDOW - 1)),
    )
    return when(
        size(all_words) > REPEAT_WINDOW, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key occurs twice or more. Entries must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: key(entry).isin(
                key(get(ordered, at - 1)), key(get(ordered, at + 1))
            ),
        )

    return bind_once(sort_array(entries), beside_an_equal)
