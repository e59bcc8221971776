"""Lenient parsing for dates that match none of the strict formats.

The text is split into time and date parts. The date is then parsed in every plausible field order,
so an ambiguous value such as `03.04.24` yields several candidates, most likely first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadtrail.functions.quoting import quote_identifier

_TIME_PATTERN = r"(?<![\d:+])(\d\d?)(?::(\d\d)(?::(\d\d)(?:[.,]\d+)?)?|(?=\s*[ap]\.?m\b))\s*(?:([ap])\.?m\b\.?)?"
_TIMEZONE_PATTERN = r"\s*(?:(?:z|utc|gmt|[ecmp][sd]?t)\b)?\s*(?:[+-]\d\d(?::?\d\d)?)?"
_WEEKDAY_PATTERN = (
    r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
)
_FILLER_PATTERN = (
    rf"\([^()]*\)|{_WEEKDAY_PATTERN}|(?<=\d)(?:st|nd|rd|th|t)\b|\b(?:at|of|on|the)\b"
)

# Indexes of the year, month and day fields. Month-first takes precedence over day-first, as in the strict formats.
_FIELD_ORDERS = {
    "month_first": (2, 0, 1),
    "day_first": (2, 1, 0),
    "year_first": (0, 1, 2),
}

_MONTH_NAMES = "january february march april may june july august september october november december".split()

# Formats for purely numeric values, which are as likely to be placeholders as real dates.
NUMERIC_FORMATS = ("spreadsheet_serial", "epoch_seconds", "epoch_millis")

# Common formats for manually entered dates and times. Repairs use only these.
_MONTH_PATTERN = f"(?:{'|'.join(f'{name}|{name[:3]}' for name in _MONTH_NAMES)})"
_TRAILING_YEAR_PATTERN = r"(?:\d{4}|\d\d)"
_COMMON_DATE_PATTERNS = (
    *(
        rf"\d{{4}}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}{_TRAILING_YEAR_PATTERN}"
        for sep in ("/", "-", r"\.")
    ),
    rf"{_MONTH_PATTERN} \d\d?,? {_TRAILING_YEAR_PATTERN}",
    *(
        rf"\d\d?{sep}{_MONTH_PATTERN}{sep}{_TRAILING_YEAR_PATTERN}"
        for sep in (" ", "-")
    ),
)
_COMMON_TIME_PATTERN = r" \d\d?:\d\d(?::\d\d)?(?: [ap]m)?(?: utc| gmt)?"


def normalize_datetime_text(column: str) -> Column:
    """Trim and lowercase the text, and add separators to compact values such as `20240305T140709`."""
    text = f"lower(trim({quote_identifier(column)}))"
    pattern = r"^((?:19|20)\d\d)(\d\d)(\d\d)(?:[t _-]?(\d\d):?(\d\d):?(\d\d)z?)?$"
    delimited = f"regexp_replace({text}, r'{pattern}', '$1-$2-$3 $4:$5:$6')"
    return F.expr(f"replace({delimited}, ' ::')")


def parse_seconds_of_day(column: str) -> Column:
    """Parse seconds since midnight from `normalize_datetime_text` output: 0 if there is no time, null if invalid."""
    hour, minute, second, am_pm = (
        f"regexp_extract({quote_identifier(column)}, r'{_TIME_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    hour, minute, second = (
        f"CAST(concat('0', {digits}) AS INT)" for digits in (hour, minute, second)
    )
    hour_24 = f"""CASE WHEN {am_pm} = '' AND {hour} < 24 THEN {hour}
                     WHEN {am_pm} != '' AND {hour} BETWEEN 1 AND 12 THEN {hour} % 12 + IF({am_pm} = 'p', 12, 0) END"""
    return F.expr(
        f"IF({minute} < 60 AND {second} < 60, {hour_24} * 3600 + {minute} * 60 + {second}, NULL)"
    )


def extract_date_fields(column: str) -> Column:
    """Split `normalize_datetime_text` output into numbers and words, ignoring time, time zone, weekday and filler."""
    date_text = f"regexp_replace(regexp_replace({quote_identifier(column)}, r'{_TIME_PATTERN}{_TIMEZONE_PATTERN}', ' '), r'{_FILLER_PATTERN}', ' ')"
    return F.expr(rf"regexp_extract_all({date_text}, r'\d+|\p{{L}}+', 0)")


def parse_timestamp_candidates(
    text_col: str, fields_col: str, seconds_col: str
) -> Column:
    """Return all candidate parses between 1900 and 2099 as (`form`, `time`) structs, most likely first.

    The arguments name the columns produced by `normalize_datetime_text`, `extract_date_fields` and
    `parse_seconds_of_day`.
    """
    text_col, fields_col, seconds_col = map(
        quote_identifier, (text_col, fields_col, seconds_col)
    )
    timestamp_exprs = {
        "spreadsheet_serial": _parse_epoch_offset_sql(
            text_col, r"\d{5}(\.\d+)?", "1899-12-30", 86400
        ),
        "epoch_seconds": _parse_epoch_offset_sql(
            text_col, r"1\d{9}(\.\d+)?", "1970-01-01", 1
        ),
        "epoch_millis": _parse_epoch_offset_sql(
            text_col, r"1\d{12}", "1970-01-01", 0.001
        ),
    }
    for fmt, order in _FIELD_ORDERS.items():
        date_expr = _make_date_sql(
            *(f"get({fields_col}, {position})" for position in order)
        )
        timestamp_exprs[fmt] = (
            f"IF(size({fields_col}) = 3, {date_expr} + {seconds_col} * INTERVAL 1 SECOND, NULL)"
        )
    candidates = ", ".join(
        f"named_struct('form', '{fmt}', 'time', {expr})"
        for fmt, expr in timestamp_exprs.items()
    )
    return F.expr(
        f"filter(array({candidates}), reading -> year(reading.time) BETWEEN 1900 AND 2099)"
    )


def filter_common_formats(column: str, candidates_col: str) -> Column:
    """Keep the candidates in `candidates_col` only if the text is a spreadsheet serial or in a common format.

    Year-first candidates require a four-digit year; a two-digit year is accepted only as the last field.
    """
    text = f"lower(trim({quote_identifier(column)}))"
    is_common_format = rf"{text} RLIKE r'\A(?:\d{{5}}|(?:{'|'.join(_COMMON_DATE_PATTERNS)})(?:{_COMMON_TIME_PATTERN})?)\z'"
    predicate = rf"{is_common_format} AND (reading.form != 'year_first' OR {text} RLIKE r'\A\d{{4}}')"
    return F.expr(f"filter({quote_identifier(candidates_col)}, reading -> {predicate})")


def _parse_epoch_offset_sql(
    text: str, pattern: str, epoch: str, unit_seconds: float
) -> str:
    elapsed = f"CAST(CAST({text} AS DOUBLE) * {unit_seconds} + 0.5 AS BIGINT) * INTERVAL 1 SECOND"
    return (
        rf"IF({text} RLIKE r'\A{pattern}\z', TIMESTAMP_NTZ '{epoch}' + {elapsed}, NULL)"
    )


def _make_date_sql(year: str, month: str, day: str) -> str:
    full_year = (
        f"CASE length({year}) WHEN 4 THEN {year} WHEN 2 THEN concat('20', {year}) END"
    )
    month_name_cases = " ".join(
        f"WHEN startswith('{name}', {month}) THEN '{number}'"
        for number, name in enumerate(_MONTH_NAMES, 1)
    )
    month_number = f"CASE WHEN length({month}) <= 2 THEN {month} {month_name_cases} END"
    return f"try_cast(concat({full_year}, '-', {month_number}, '-', {day}) AS TIMESTAMP_NTZ)"
