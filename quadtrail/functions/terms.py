"""Expressions for academic term keys: strings made of a year and a two-digit code, such as `202340`."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring

from quadtrail.functions.quoting import quote_identifier, quote_literal

WINTER, SUMMER, FALL = "10", "30", "40"

# Maps each term code to its first and last month. Entries must be in chronological order.
Calendar = Mapping[str, tuple[int, int]]
THREE_TERM_CALENDAR: Calendar = {WINTER: (1, 4), SUMMER: (5, 8), FALL: (9, 12)}
HALF_YEAR_CALENDAR: Calendar = {WINTER: (1, 6), FALL: (7, 12)}


def date_to_term(column: str, calendar: Calendar = THREE_TERM_CALENDAR) -> Column:
    """Return the term that contains a date or timestamp, or null for null input."""
    date_col = quote_identifier(column)
    cases = " ".join(
        f"WHEN month({date_col}) <= {last_month} THEN {quote_literal(code)}"
        for code, (_, last_month) in calendar.items()
    )
    return expr(f"concat(CAST(year({date_col}) AS STRING), CASE {cases} END)")


def term_year(column: str) -> Column:
    """Return the year of a term key (its first four characters)."""
    return substring(column, 1, 4)


def term_code(column: str) -> Column:
    """Return the code of a term key (its last two characters)."""
    return expr(f"substr({quote_identifier(column)}, -2)")


def term_start(column: str) -> Column:
    """Return the first day of a term."""
    month = _map_term_code_sql(
        column,
        {code: first_month for code, (first_month, _) in THREE_TERM_CALENDAR.items()},
    )
    return expr(f"make_date({_term_year_sql(column)}, {month}, 1)")


def term_end(column: str) -> Column:
    """Return the last day of a term."""
    month = _map_term_code_sql(
        column,
        {code: last_month for code, (_, last_month) in THREE_TERM_CALENDAR.items()},
    )
    return expr(f"last_day(make_date({_term_year_sql(column)}, {month}, 1))")


def term_index(column: str) -> Column:
    """Return a sequential index that increases by one per term, including summer terms."""
    position = _map_term_code_sql(
        column, {code: position for position, code in enumerate(THREE_TERM_CALENDAR)}
    )
    return expr(f"{_term_year_sql(column)} * {len(THREE_TERM_CALENDAR)} + {position}")


def same_term_next_year(column: str) -> Column:
    """Return the same term in the following year."""
    return expr(
        f"concat(lpad({_term_year_sql(column)} + 1, 4, '0'), right({quote_identifier(column)}, 2))"
    )


def next_regular_term(column: str) -> Column:
    """Return the next non-summer term."""
    year = _term_year_sql(column)
    return expr(
        f"""CASE right({quote_identifier(column)}, 2) WHEN '{FALL}' THEN concat(lpad({year} + 1, 4, '0'), '{WINTER}')
            ELSE concat(lpad({year}, 4, '0'), '{FALL}') END"""
    )


def _term_year_sql(column: str) -> str:
    return f"try_cast(substr({quote_identifier(column)}, 1, 4) AS INT)"


def _map_term_code_sql(column: str, mapping: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN {quote_literal(code)} THEN {value}" for code, value in mapping.items()
    )
    return f"CASE right({quote_identifier(column)}, 2) {cases} END"
