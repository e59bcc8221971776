"""Expressions for missing-value handling, text normalization and recoding."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, trim

from quadtrail.functions.quoting import quote_identifier, quote_literal, quote_literals

# Tokens that spreadsheets and CSV tools use for missing values. Matching is exact.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    text = quote_identifier(column)
    return expr(
        f"CASE WHEN {text} NOT IN ({quote_literals(MISSING_TOKENS)}) THEN {text} END"
    )


def normalize_text(column: str) -> Column:
    """Trim and lowercase text for matching manually entered values."""
    return lower(trim(column))


def recode(
    column: str, mapping: Mapping[str, str], keep_unknown: bool = False
) -> Column:
    """Replace values by exact match on `mapping`. Unmapped values become null unless `keep_unknown` is set."""
    text = quote_identifier(column)
    fallback = text if keep_unknown else "CAST(NULL AS STRING)"
    cases = " ".join(
        f"WHEN {quote_literal(old)} THEN {quote_literal(new)}"
        for old, new in mapping.items()
    )
    return expr(f"CASE {text} {cases} ELSE {fallback} END" if mapping else fallback)


def is_positive_count(column: str) -> Column:
    """Check whether a manually entered count such as `2` or `3+` starts with a digit from 1 to 9."""
    return expr(f"coalesce({quote_identifier(column)} RLIKE '^[1-9]', false)")
