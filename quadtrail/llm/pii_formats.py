"""PII formats supported by pseudonymisation, each encoded as a mixed-radix number.

A format's `radices` and `digits` are SQL expressions that compute two integer arrays from a valid
`value`. Any choice of digits below those radices encodes another valid value with the same layout
and radices. The `written` expression renders that value from `value` and the new `digits`.
"""

import string
from typing import NamedTuple

from quadtrail.functions.quoting import quote_literal, quote_literals

# Each character of an email address is substituted within its own alphabet, preserving case.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

# English month names.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# A match must not be adjacent to a letter or digit, or be part of a longer dotted or dashed number.
_START_BOUNDARY = r"(?<![\p{L}\p{N}_+])(?<![0-9][-./])"
_END_BOUNDARY = r"(?![\p{L}\p{N}_]|[-./][0-9])"


class PiiFormat(NamedTuple):
    """The regex and SQL expressions that detect, validate, encode and render one type of PII.

    `opens` is a zero-width assertion that matches where a value may start.
    """

    kind: str
    pattern: str
    valid: str
    radices: str
    digits: str
    written: str
    opens: str = _START_BOUNDARY


def _bind_once_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_numbers_sql(text: str, pattern: str = "[0-9]") -> str:
    return f"cast(regexp_extract_all({text}, '{pattern}', 0) AS array<int>)"


def _replace_digits_sql(template: str, new_digits: str) -> str:
    """Return SQL that replaces the decimal digits of `template`, in order, with the array `new_digits`."""
    return f"concat_ws('', zip_with(split({template}, '[0-9]'), {new_digits}, (gap, n) -> concat_ws('', gap, string(n))))"


def _decimal_format(
    kind: str, pattern: str, valid: str, digits: str, written: str
) -> PiiFormat:
    return PiiFormat(
        kind,
        pattern + _END_BOUNDARY,
        valid,
        f"array_repeat(10, size({digits}))",
        digits,
        written,
    )


def _payment_card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers. The first digit (the industry identifier) is preserved."""

    def luhn_sum_sql(digits: str) -> str:
        weighted = f"transform(reverse({digits}), (n, at) -> if(at % 2 = 0, n, 2 * n - if(n > 4, 9, 0)))"
        return f"aggregate({weighted}, 0, (total, n) -> total + n)"

    all_digits = _extract_numbers_sql("value")
    payload = "concat(array(int(left(value, 1))), digits)"
    check_digit = f"pmod(-{luhn_sum_sql(f'array_append({payload}, 0)')}, 10)"
    return _decimal_format(
        "card",
        r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
        valid=f"{luhn_sum_sql(all_digits)} % 10 = 0",
        digits=f"slice({all_digits}, 2, size({all_digits}) - 2)",
        written=_replace_digits_sql("value", f"array_append({payload}, {check_digit})"),
    )


def _iban_format() -> PiiFormat:
    """Build the format for IBANs that pass the mod-97 check. The country code and any letters are preserved."""

    def mod97_sql(text: str) -> str:
        step = "(rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
        return f"aggregate(regexp_extract_all({text}, '[0-9A-Z]', 0), 0, (rest, symbol) -> {step})"

    check_digits = (
        f"lpad(98 - {mod97_sql("concat(account, left(value, 2), '00')")}, 2, '0')"
    )
    return _decimal_format(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9]{1,3})?)",
        valid=f"substr(value, 3, 2) BETWEEN '02' AND '98' AND {mod97_sql('substr(value, 5) || left(value, 4)')} = 1",
        digits=_extract_numbers_sql("substr(value, 5)"),
        written=_bind_once_sql(
            "account",
            _replace_digits_sql("substr(value, 5)", "digits"),
            f"left(value, 2) || {check_digits} || account",
        ),
    )


def _phone_format() -> PiiFormat:
    """Build the format for international and North American phone numbers.

    At most the last ten digits are replaced, so a country code before them does not affect the result.
    """
    all_digits = _extract_numbers_sql("value")
    n_replaced = f"least(10, size({all_digits}) - if(startswith(value, '+'), 1, 0))"
    return _decimal_format(
        "phone",
        r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9])",
        valid="true",
        digits=f"slice({all_digits}, -{n_replaced}, {n_replaced})",
        written=_replace_digits_sql(
            "value",
            f"concat(slice({all_digits}, 1, size({all_digits}) - size(digits)), digits)",
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the format for US Social Security numbers: area 1 to 899 except 666, with a non-zero group and serial."""
    area, group, serial = (f"int(split_part(value, '-', {part}))" for part in (1, 2, 3))
    return PiiFormat(
        "social_security",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END_BOUNDARY,
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        radices="array(898, 99, 9999)",
        digits=f"array({area} - if({area} > 666, 2, 1), {group} - 1, {serial} - 1)",
        written="format_string('%03d-%02d-%04d', digits[0] + if(digits[0] < 665, 1, 2), digits[1] + 1, digits[2] + 1)",
    )


def _ipv4_format() -> PiiFormat:
    """Build the format for IPv4 addresses. Each octet keeps its number of digits."""
    octets = _extract_numbers_sql("value", "[0-9]+")
    min_for_width = "CASE WHEN n < 10 THEN 0 WHEN n < 100 THEN 10 ELSE 100 END"
    return PiiFormat(
        "ip_address",
        r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})" + _END_BOUNDARY,
        valid=f"array_max({octets}) <= 255",
        radices=f"transform({octets}, n -> CASE WHEN n < 10 THEN 10 WHEN n < 100 THEN 90 ELSE 156 END)",
        digits=f"transform({octets}, n -> n - {min_for_width})",
        written=f"concat_ws('.', zip_with({octets}, digits, (n, digit) -> string(digit + {min_for_width})))",
    )


def _parse_date_sql(year: int, month: int, day: int) -> str:
    """Return SQL that parses `value` as a date, or null if invalid. The arguments are the indexes of the date parts."""
    parts = "regexp_extract_all(value, '[0-9]+|[A-Z][a-z]{2}', 0)"
    month_from_name = f"array_position(array({quote_literals(name[:3] for name in MONTHS)}), {parts}[{month}])"
    month_number = (
        f"if({month_from_name} > 0, string({month_from_name}), {parts}[{month}])"
    )
    return f"try_cast(concat_ws('-', {parts}[{year}], {month_number}, {parts}[{day}]) AS date)"


def _format_date_sql(day: str, template: str) -> str:
    """Return SQL that formats a date with a printf-style template taking the year, month, day and month name."""
    month_name = f"element_at(array({quote_literals(MONTHS)}), month(moved))"
    return _bind_once_sql(
        "moved",
        day,
        f"format_string({quote_literal(template)}, year(moved), month(moved), day(moved), {month_name})",
    )


def _date_format(
    pattern: str, template: str, year: int, month: int, day: int
) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, a range of exactly 17 * 4297 days."""
    day_offset = f"datediff({_parse_date_sql(year, month, day)}, DATE '1900-01-01')"
    return PiiFormat(
        "date",
        pattern + f"(?:(?=T[0-9])|{_END_BOUNDARY})",
        valid=f"{day_offset} BETWEEN 0 AND 17 * 4297 - 1",
        radices="array(17, 4297)",
        digits=_bind_once_sql(
            "days", day_offset, "array(int(days DIV 4297), days % 4297)"
        ),
        written=_format_date_sql(
            "date_add(DATE '1900-01-01', digits[0] * 4297 + digits[1])", template
        ),
    )


def _month_name_date_formats(letters: int) -> list[PiiFormat]:
    """Build formats for `March 5, 2024` and `5 March 2024`, with month names truncated to `letters` characters."""
    month_pattern = f"(?:{'|'.join(month[:letters] for month in MONTHS)})"
    month_spec = f"%4$.{letters}s"
    return [
        _date_format(
            month_pattern + " [0-9]{1,2}, [0-9]{4}",
            f"{month_spec} %3$d, %1$d",
            month=0,
            day=1,
            year=2,
        ),
        _date_format(
            "[0-9]{1,2} " + month_pattern + " [0-9]{4}",
            f"%3$d {month_spec} %1$d",
            day=0,
            month=1,
            year=2,
        ),
    ]


def _day_first_date_format() -> PiiFormat:
    """Build the format for unambiguously day-first dates such as `25/12/2024`.

    Replacement dates also fall after the 12th, so they remain unambiguous. Leap years map to leap
    years and common years to common years, which keeps the number of eligible dates the same.
    """

    def dates_after_12th_sql(year: str) -> str:
        all_dates = "sequence(make_date(chosen, 1, 1), make_date(chosen, 12, 31))"
        return _bind_once_sql(
            "chosen", year, f"filter({all_dates}, one -> day(one) > 12)"
        )

    parsed_date = _parse_date_sql(day=0, month=1, year=2)
    same_year_length = (
        "dayofyear(make_date(other, 12, 31)) = dayofyear(make_date(own, 12, 31))"
    )
    years = _bind_once_sql(
        "own",
        f"year({parsed_date})",
        f"filter(sequence(1900, 2099), other -> {same_year_length})",
    )
    dates = dates_after_12th_sql(f"year({parsed_date})")
    return PiiFormat(
        "date",
        "(?:1[3-9]|[23][0-9])/[0-9]{1,2}/[0-9]{4}" + _END_BOUNDARY,
        valid=f"year({parsed_date}) BETWEEN 1900 AND 2099",
        radices=f"array(size({years}), size({dates}))",
        digits=f"array(int(array_position({years}, year({parsed_date}))) - 1, int(array_position({dates}, {parsed_date})) - 1)",
        written=_format_date_sql(
            f"{dates_after_12th_sql(f'{years}[digits[0]]')}[digits[1]]",
            "%3$02d/%2$02d/%1$04d",
        ),
    )


def _email_format() -> PiiFormat:
    """Build the case-insensitive format for email addresses. Punctuation and the top-level domain are preserved."""
    tld = "substring_index(value, '.', -1)"
    characters = (
        f"regexp_extract_all(left(value, length(value) - length({tld})), '.', 0)"
    )
    alphabet = f"coalesce(get(filter(array({quote_literals(ALPHABETS)}), letters -> contains(letters, lower(c))), 0), c)"
    replacement = _bind_once_sql(
        "new", f"substr({alphabet}, digit + 1, 1)", "if(c = lower(c), new, upper(new))"
    )
    return PiiFormat(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}_.+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        valid="true",
        radices=f"transform({characters}, c -> length({alphabet}))",
        digits=f"transform({characters}, c -> greatest(instr({alphabet}, lower(c)) - 1, 0))",
        written=f"concat_ws('', zip_with({characters}, digits, (c, digit) -> {replacement}), {tld})",
        opens=r"(?<![\p{L}\p{N}_])",
    )


# In priority order: if several formats match at the same position, the first one is used.
PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _payment_card_format(),
    _ssn_format(),
    _phone_format(),
    _ipv4_format(),
    _date_format(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%1$04d-%2$02d-%3$02d", year=0, month=1, day=2
    ),
    _day_first_date_format(),
    _date_format(
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%2$02d/%3$02d/%1$04d", month=0, day=1, year=2
    ),
    _date_format(
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
        "%3$02d.%2$02d.%1$04d",
        day=0,
        month=1,
        year=2,
    ),
    *_month_name_date_formats(letters=max(map(len, MONTHS))),
    *_month_name_date_formats(letters=3),
)
