"""Strict parsers for the date formats used in the exports.

Timestamps are wall-clock values (`timestamp_ntz`). Time zone offsets in the text are ignored, so
an evening activity never shifts into the next day or term, and results do not depend on the
session time zone. Unrecognized formats and invalid dates parse to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadtrail.functions.quoting import quote_identifier, quote_literals

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_NAME_PATTERN = f"(?:{'|'.join(MONTH_NAMES)})"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d| [+-]\d{4})"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d(?::[0-5]\d)?"
_SLASH_TIME_PATTERN = rf"(?:(?:[01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}|(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M)"

DATE_FORMAT_PATTERNS = {
    "iso": rf"{_ISO_DATE_PATTERN}(?:[ T]{_ISO_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?",
    "slash": rf"\d\d?/\d\d?/{_YEAR_PATTERN}(?: {_SLASH_TIME_PATTERN})?",
    "compact": rf"{_YEAR_PATTERN}\d{{4}}",
    "named": rf"{_MONTH_NAME_PATTERN} \d\d?, {_YEAR_PATTERN}",
}


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _month_name_to_iso_sql(text: str) -> str:
    """Build SQL that rewrites `Mar 5, 2024` or `Mar 05 2024` in year-month-day order."""
    month = (
        f"array_position(array({quote_literals(MONTH_NAMES)}), substr({text}, 1, 3))"
    )
    return f"concat(substr({text}, -4), '-', CAST({month} AS STRING), '-', replace(substr({text}, 5, 2), ','))"


def parse_timestamp(column: str) -> Column:
    """Parse text matching any of the `DATE_FORMAT_PATTERNS`. Dates without a time default to midnight.

    Examples: `2024-03-05T14:07:09-05:00`, `3/5/2024 2:07 PM`, `20240305`, `Mar 5, 2024`.
    """
    text = quote_identifier(column)
    iso_exprs = {
        "iso": f"substr({text}, 1, 19)",
        "slash": rf"regexp_replace({text}, r'^(\d+)/(\d+)/(\d+)( [\d:]+)?.*', '$3-$1-$2$4')",
        "compact": f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))",
        "named": _month_name_to_iso_sql(text),
    }
    timestamp_exprs = {
        fmt: f"try_cast({iso_expr} AS TIMESTAMP_NTZ)"
        for fmt, iso_expr in iso_exprs.items()
    }
    timestamp_exprs["slash"] += f""" + CASE
        WHEN endswith({text}, 'PM') AND NOT contains({text}, ' 12:') THEN INTERVAL 12 HOURS
        WHEN endswith({text}, 'AM') AND contains({text}, ' 12:') THEN INTERVAL -12 HOURS
        ELSE INTERVAL 0 HOURS END"""
    cases = " ".join(
        f"WHEN {_full_match_sql(text, DATE_FORMAT_PATTERNS[fmt])} THEN {expr}"
        for fmt, expr in timestamp_exprs.items()
    )
    return F.expr(f"CASE {cases} END")


def detect_date_format(column: str) -> Column:
    """Return the name of the format that the text matches, without checking that the date is valid."""
    text = quote_identifier(column)
    cases = " ".join(
        f"WHEN {_full_match_sql(text, pattern)} THEN '{fmt}'"
        for fmt, pattern in DATE_FORMAT_PATTERNS.items()
    )
    return F.expr(f"CASE {cases} END")


def parse_iso_date(column: str) -> Column:
    """Parse a date in strict ISO format, such as `2024-03-05`."""
    text = quote_identifier(column)
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS DATE) END"
    )


def parse_embedded_date(column: str) -> Column:
    """Parse the date in characters 5 to 15 of text such as `Tue Oct 10 2023 09:30:00 GMT-0400`."""
    text = f"substr({quote_identifier(column)}, 5, 11)"
    is_date = _full_match_sql(text, rf"{_MONTH_NAME_PATTERN} \d\d {_YEAR_PATTERN}")
    return F.expr(
        f"CASE WHEN {is_date} THEN try_cast({_month_name_to_iso_sql(text)} AS DATE) END"
    )


def to_calendar_date(column: str) -> Column:
    """Cast a wall-clock timestamp to a date."""
    return F.expr(f"CAST({quote_identifier(column)} AS DATE)")


def to_date_key(column: str) -> Column:
    """Format a date or timestamp as an eight-digit date key, such as `20240305`."""
    date_col = quote_identifier(column)
    return F.expr(
        f"CAST(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}) AS STRING)"
    )


def to_wall_clock_seconds(column: str) -> Column:
    """Return wall-clock seconds since 1970, so that differences are unaffected by daylight saving time."""
    return F.expr(
        f"CAST({quote_identifier(column)} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
    )
