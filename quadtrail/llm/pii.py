"""Format-preserving pseudonymisation of PII. Uses only built-in functions and needs no shuffle.

Each value that passes its format's validation is parsed into digits, which a keyed Feistel network
permutes. The pseudonym is itself a valid value with the same layout. For a given key, equal values
get equal pseudonyms in every document, distinct values get distinct ones, and the mapping is
reversible. As with any random permutation, one value in a format's domain is expected to map to itself.

This is pseudonymisation, not anonymisation. A hash of the key appears in Spark's query plans and
event logs and is as sensitive as the key itself, so restrict access to those as well.
"""

import hashlib
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from quadtrail.functions.quoting import quote_literal
from quadtrail.llm.columns import bind_once, pack, unpack
from quadtrail.llm.pii_formats import PII_FORMATS, PiiFormat

FEISTEL_ROUNDS = 10


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in `text` with pseudonyms, and add `n_replaced` and the sorted `kinds` found.

    All input columns are returned; the new ones overwrite any of the same names. Values that fail
    validation, such as a card number with a wrong check digit or 30 February, are left unchanged, as
    is all other text. Numeric dates always get two-digit days and months. A null text stays null,
    with nothing replaced. Rows are processed independently, so duplicates get equal results and
    empty input gives empty output. The cost per text is linear in its length.
    """
    return _replace_pii(docs, key, formats, direction=1)


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and formats.

    A date is restored to the same day, but its leading zeros may differ, and an abbreviated month
    name is restored in full if its pseudonym fell in May.
    """
    return _replace_pii(docs, key, formats, direction=-1)


def feistel_permute(
    digits: Column, radices: Column, secret: Column, direction: int = 1
) -> Column:
    """Permute a number given as mixed-radix digits, or apply the inverse permutation if `direction` is -1.

    The digits at even positions form one half and those at odd positions the other. In alternating
    rounds, each half is shifted digit by digit by a keyed SHA-256 hash of the other.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, pos: (pos + round_index) % 2 == 1)

        def shift_digits(seed: Column) -> Column:
            def compute_shift(pos: Column) -> Column:
                return conv(
                    substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                ).cast("long")

            return transform(
                state,
                lambda digit, pos: when((pos + round_index) % 2 == 1, digit).otherwise(
                    pmod(digit + direction * compute_shift(pos), radices[pos]).cast(
                        "int"
                    )
                ),
            )

        return bind_once(
            concat_ws(
                "|",
                secret,
                round_index,
                radices.cast("string"),
                fixed_half.cast("string"),
            ),
            shift_digits,
        )

    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))[::direction]),
        digits.cast("array<int>"),
        apply_round,
    )


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], direction: int
) -> DataFrame:
    if not key or not formats:
        raise ValueError("a key and at least one format are needed")
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = _build_combined_pattern(formats)
    text = col("row.text")

    def permute_number(number: Column) -> Column:
        tweaked_secret = concat(lit(secret), number["kind"])
        return number.withField(
            "digits",
            feistel_permute(
                number["digits"], number["radices"], tweaked_secret, direction
            ),
        )

    # Every format contains a digit or an at sign, and prefiltering on those is far cheaper than the full regex.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    packed_df = pack(docs).withColumn("found", matches)
    packed_df = packed_df.withColumn(
        "numbers",
        transform(
            expr(f"transform(found, value -> {_parse_value_sql(formats)})"),
            permute_number,
        ),
    )
    pseudonyms = expr(
        f"zip_with(found, numbers, (value, number) -> {_format_value_sql(formats)})"
    )
    segments = zip_with(
        split(text, pattern),
        pseudonyms,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    kinds = array_compact("numbers.kind")
    return unpack(
        packed_df,
        text=when(size(kinds) > 0, concat_ws("", segments)).otherwise(text),
        n_replaced=size(kinds).cast("long"),
        kinds=sort_array(array_distinct(kinds)),
    )


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build one regex for all formats, in order. Prefixes are tested at every character, so adjacent formats share them."""
    prefix_groups = groupby(formats, lambda fmt: fmt.opens)
    return "|".join(
        f"{prefix}(?:{'|'.join(fmt.pattern for fmt in group)})"
        for prefix, group in prefix_groups
    )


def _parse_value_sql(formats: Sequence[PiiFormat]) -> str:
    """Build SQL that parses `value` into a mixed-radix number of its matching format, or null if it is invalid."""
    cases = (
        f"WHEN value RLIKE {quote_literal(f'^(?:{fmt.pattern})$')} THEN if({fmt.valid}, named_struct("
        f"'format', {index}, 'kind', {quote_literal(fmt.kind)}, 'radices', {fmt.radices}, 'digits', {fmt.digits}), NULL)"
        for index, fmt in enumerate(formats)
    )
    return f"CASE {' '.join(cases)} END"


def _format_value_sql(formats: Sequence[PiiFormat]) -> str:
    """Build SQL that formats `number` in the layout of `value`, or returns `value` unchanged if `number` is null."""
    cases = (f"WHEN {index} THEN {fmt.written}" for index, fmt in enumerate(formats))
    return f"transform(array(number.digits), digits -> CASE number.format {' '.join(cases)} ELSE value END)[0]"
