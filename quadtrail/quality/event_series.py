"""Group spelling variants of event titles into series with fuzzy matching.

To avoid pairwise comparison, each title emits a few signatures (blocking keys), and titles that share
one are linked to the title with the most check-ins. No join here is broadcast, because both sides grow
with the number of titles and are far larger in memory than on disk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    trim,
    xxhash64,
)

from quadtrail.functions.text import null_if_missing
from quadtrail.operators.graph import connected_components
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.sources.scratch import keeps_only_result, materialize

# Decorations that organisers add to a title without changing which event it is: a status or venue
# (in brackets, delimited by punctuation or on its own line), and the year or term.
_STATUS_PATTERN = r"online|virtual|hybrid|in[ -]person|zoom|webinar|room \w+|cancell?ed|postponed|rescheduled|moved|new|full"
_DECORATION_PATTERNS = (
    rf"[(\[]\s*+(?:{_STATUS_PATTERN})\s*+[)\]]",
    rf"^\W*+(?:{_STATUS_PATTERN})\s*[-–—:|!]|[-–—:|\v]\s*+(?:{_STATUS_PATTERN})\W*+$",
    r"\b(?:(?:winter|spring|summer|fall) )?(?:19|20)\d\d\b",
)

# Other bracketed text and any lines after the first. These may be incidental or may distinguish two events.
_ANNOTATION_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]|(?s)(?<=\S)\h*+\v.*"

# Numbers, Roman numerals and single letters identify the parts of a course, so they are never treated as typos.
_SEQUENCE_LABEL_PATTERN = (
    r"\d+|(?<!\S)(?:(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})|\p{L})(?!\S)"
)

# Words for the same kind of event.
_SYNONYMS = (
    ("fair", "expo"),
    ("workshop", "clinic", "bootcamp"),
    ("talk", "lecture", "seminar"),
    ("panel", "forum", "roundtable"),
    ("mixer", "social", "reception"),
    ("night", "evening"),
)

# In shorter titles, a one-letter difference is as likely to be a different word as a typo.
_MIN_LETTERS = 8

_LETTERS_PER_TASK = 400_000


def tokenize_title(title: Column) -> Column:
    """Return the title as lowercase, space-separated words with decorations and punctuation removed.

    A title that consists only of decorations falls back to its trimmed, lowercased text.
    """
    cleaned = lower(title)
    for pattern in _DECORATION_PATTERNS:
        cleaned = regexp_replace(cleaned, pattern, " ")
    words = trim(
        regexp_replace(
            replace(cleaned, lit("&"), lit(" and ")), r"[^\p{L}\p{M}\p{N}+#]+", " "
        )
    )
    return coalesce(nullif(words, lit("")), lower(trim(title)))


@keeps_only_result
def group_event_names(
    activities: DataFrame, listings: DataFrame | None = None, typo_ratio: float = 3
) -> DataFrame:
    """Return one row per raw title, with its series and that series' attendance.

    Titles belong to the same series if they differ only in case, punctuation, decorations and word
    order. A title is also linked to one with at least `typo_ratio` times its check-ins if it differs
    by a single typo or only adds an annotation. A title counts as renamed if a listing in the event
    calendar, `listings`, was copied from one with the old title, or if one title replaced another and
    they differ only by synonyms. No rule depends on data volume. Each series is named after its most
    frequent spelling.
    """
    spellings = materialize(
        activities.filter("trim(events_name) != ''")
        .groupBy("events_name")
        .agg(
            count("*").alias("checkins"),
            F.min("term").alias("first_term"),
            F.max("term").alias("last_term"),
        )
        .withColumn("words", tokenize_title(col("events_name")))
        .withColumn("title", md5("words"))
    )
    titles = materialize(
        spellings.groupBy("title", "words").agg(*_build_attendance_aggregates())
    )
    edges = [
        _link_typo_variants(titles, typo_ratio),
        _link_annotated_variants(spellings, titles, typo_ratio),
    ]
    edges += [_link_word_order_variants(titles), _link_renamed_titles(titles)]
    if listings is not None:
        edges.append(_link_copied_listings(listings))
    components = connected_components(union_by_name(edges)).withColumnRenamed(
        "node", "title"
    )

    clustered = skew_safe_join(
        spellings, components, ["title"], "left", broadcast=False
    )
    clustered = materialize(
        clustered.withColumn("series", coalesce("component", "title"))
    )
    series = clustered.groupBy("series").agg(
        expr(
            "min_by(struct(events_name, title), struct(-checkins, events_name)) AS main"
        ),
        *_build_attendance_aggregates("series_"),
    )
    return skew_safe_join(clustered, series, ["series"], broadcast=False).selectExpr(
        "events_name",
        "trim(main.events_name) AS series_name",
        """CASE WHEN events_name = main.events_name THEN 'main' WHEN title = main.title THEN 'decorated'
                ELSE 'respelt' END AS relation""",
        "checkins",
        "series_checkins",
        "series_first_term",
        "series_last_term",
    )


def aggregate_series_attendance(
    activities: DataFrame, series_mapping: DataFrame
) -> DataFrame:
    """Count dated check-ins and distinct students per term and series, using the output of `group_event_names`."""
    series = series_mapping.select("events_name", "series_name")
    checkins = skew_safe_join(
        activities.filter("term IS NOT NULL"), series, ["events_name"], broadcast=False
    )
    return checkins.groupBy("series_name", "term").agg(
        count("*").alias("checkins"), count_distinct("student_id").alias("students")
    )


def _build_attendance_aggregates(prefix: str = "") -> list[Column]:
    return [
        F.sum("checkins").alias(f"{prefix}checkins"),
        F.min("first_term").alias(f"{prefix}first_term"),
        F.max("last_term").alias(f"{prefix}last_term"),
    ]


def _link_typo_variants(titles: DataFrame, typo_ratio: float) -> DataFrame:
    """Link titles that have the same sequence labels and match after deleting at most one letter from each."""
    labelled = titles.withColumn(
        "labels", xxhash64(regexp_extract_all("words", lit(_SEQUENCE_LABEL_PATTERN), 0))
    )
    signatures = _build_deletion_signatures(labelled).filter(
        f"omitted = '' OR letters >= {_MIN_LETTERS}"
    )
    signatures = materialize(
        signatures.select(
            "title", "checkins", xxhash64("signature", "labels").alias("signature")
        )
    )
    candidates = _join_signature_representative(signatures).filter(
        col("leader.checkins") >= col("checkins") * typo_ratio
    )
    # Keep only the best match, so a typo that is close to two real titles does not merge their series.
    return candidates.groupBy("title").agg(F.max("leader")["title"].alias("other"))


def _link_annotated_variants(
    spellings: DataFrame, titles: DataFrame, min_ratio: float
) -> DataFrame:
    """Link a title to its unannotated form if that form has at least `min_ratio` times as many check-ins."""
    base_title_hash = md5(
        tokenize_title(regexp_replace("events_name", _ANNOTATION_PATTERN, " "))
    )
    annotated = (
        spellings.select("title", base_title_hash.alias("other"))
        .filter("title != other")
        .distinct()
    )
    base_titles = titles.selectExpr("title AS other", "checkins AS other_checkins")
    annotated = materialize(
        annotated.join(titles.select("title", "checkins").hint("merge"), "title")
    )
    candidates = skew_safe_join(annotated, base_titles, ["other"], broadcast=False)
    return candidates.filter(
        col("other_checkins") >= col("checkins") * min_ratio
    ).select("title", "other")


def _link_word_order_variants(titles: DataFrame) -> DataFrame:
    """Link titles that contain the same words in any order."""
    signatures = titles.withColumn(
        "signature", expr("md5(array_join(sort_array(split(words, ' ')), ' '))")
    )
    return _join_signature_representative(signatures).selectExpr(
        "title", "leader.title AS other"
    )


def _link_copied_listings(listings: DataFrame) -> DataFrame:
    """Link each listing to the one it was copied from. Untitled listings use their ID to keep the chain connected."""
    title_hash = md5(nullif(tokenize_title(null_if_missing("title")), lit("")))
    nodes = listings.withColumn(
        "title", coalesce(title_hash, col("listing_id").cast("string"))
    )
    originals = nodes.selectExpr("listing_id AS copied_from", "title AS other")
    copies = nodes.filter("copied_from IS NOT NULL")
    return skew_safe_join(copies, originals, ["copied_from"], broadcast=False).select(
        "title", "other"
    )


def _link_renamed_titles(titles: DataFrame) -> DataFrame:
    """Link titles if exactly two match after synonym normalization and one ended before the other began."""
    canonical_words = col("words")
    for synonyms in _SYNONYMS:
        canonical_words = regexp_replace(
            canonical_words, rf"\b(?:{'|'.join(synonyms)})\b", synonyms[0]
        )
    synonym_groups = titles.groupBy(md5(canonical_words)).agg(
        F.min("title").alias("title"),
        F.max("title").alias("other"),
        expr("count(*) = 2 AND min(last_term) < max(first_term) AS took_over"),
    )
    return synonym_groups.filter("took_over").select("title", "other")


def _join_signature_representative(signatures: DataFrame) -> DataFrame:
    representative = F.max(struct("checkins", "title"))
    signature_groups = signatures.groupBy("signature").agg(
        representative.alias("leader"), count("*").alias("uses")
    )
    return skew_safe_join(
        signatures,
        materialize(signature_groups.filter("uses > 1")),
        ["signature"],
        broadcast=False,
    )


def _build_deletion_signatures(titles: DataFrame) -> DataFrame:
    """Compute a `signature` for each title with each letter `omitted` in turn, and with none omitted (`''`).

    A signature is the XOR of the (letter, position) hashes. Deleting a letter shifts those after it,
    so two running hashes yield all signatures in time linear in the title's length.
    """
    letters = expr(
        "posexplode(array_append(split(replace(words, ' '), ''), '')) AS (at, omitted)"
    )
    # Repartition by title before exploding, so the windows do not need to shuffle the per-letter rows.
    num_partitions = (
        1 + (titles.agg(F.sum(length("words"))).first()[0] or 0) // _LETTERS_PER_TASK
    )
    exploded = (
        titles.repartition(num_partitions, "title").select("*", letters).drop("words")
    )
    letter_hash, shifted_hash = (
        expr(f"IF(omitted = '', 0, xxhash64(omitted, {position}))")
        for position in ("at", "at - 1")
    )
    title_window = Window.partitionBy("title")
    prefix_correction = bit_xor(shifted_hash.bitwiseXOR(letter_hash)).over(
        title_window.orderBy("at")
    )
    signature = (
        bit_xor(shifted_hash)
        .over(title_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(letter_hash)
    )
    return exploded.withColumns(
        {"signature": signature, "letters": F.max("at").over(title_window)}
    )
