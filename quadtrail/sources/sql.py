"""Building blocks for the reference SQL that defines each query's expected output.

Each package keeps its reference queries in its `sql` module. They run on DuckDB against views
named after the input tables and favor simplicity over scalability. The tests compare the Spark
jobs' output against them.
"""

from textwrap import dedent

from quadtrail.domain import ACTIVITY_TABLES, EVENT_TYPES
from quadtrail.functions.text import MISSING_TOKENS


def with_ctes(body: str, **ctes: str) -> str:
    """Prepend a WITH clause to `body`, defining each keyword argument as a CTE."""
    cte_definitions = ",\n".join(
        f"{name} AS ({dedent(sql)})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{dedent(body)}"


def null_if_missing(expr: str) -> str:
    """Build an expression that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} IN {MISSING_TOKENS} THEN NULL ELSE {expr} END"


def select_with_missing_as_null(table: str) -> str:
    """Build a query that selects all columns as strings, including any `row_seq`, with missing values as null."""
    return f"SELECT {null_if_missing('COLUMNS(*)::VARCHAR')} FROM {table}"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a date string to a timestamp, or null if it is invalid or unsupported."""
    return rf"""list_filter([CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d:[0-5]\d(Z|[+-]\d\d:\d\d| [+-]\d{{4}})?)?')
            THEN try_strptime(replace({expr}[1:19], 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:[0-5]\d)?)?')
            THEN try_strptime({expr}, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:[0-5]\d)? [AP]M')
            THEN try_strptime({expr}, ['%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p'])
        WHEN regexp_full_match({expr}, '\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')
        WHEN regexp_full_match({expr}, '[A-Z][a-z][a-z] \d\d?, \d{{4}}') THEN try_strptime({expr}, '%b %d, %Y')
        END], lambda moment: year(moment) BETWEEN 1900 AND 2099)[1]"""


def parse_candidate_timestamps(expr: str) -> str:
    """Build an expression listing candidate timestamps for a date in a common fallback format, month-first before day-first."""
    numeric_formats = [
        f"%{a}{sep}%{b}{sep}%y" for a, b in ("md", "dm") for sep in "/-."
    ]
    month_name_formats = [
        "%b %d, %y",
        "%b %d %y",
        "%d %b %y",
        "%d-%b-%y",
        "%B %d, %y",
        "%B %d %y",
        "%d %B %y",
        "%d-%B-%y",
    ]
    date_formats = [
        fmt.replace("%y", "%Y") for fmt in (*numeric_formats, *month_name_formats)
    ] + [f"%Y{sep}%m{sep}%d" for sep in "/-."]
    time_formats = ["", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p"]
    without_timezone = rf"regexp_replace(lower(trim({expr}, ' ')), '(:\d\d( [ap]m)?) (utc|gmt)$', '\1')"
    with_full_year = rf"regexp_replace({without_timezone}, '^((?:\d\d?|[a-z]+)[-/. ](?:\d\d?,?|[a-z]+)[-/. ])(\d\d)( |$)', '\120\2\3')"
    parse_attempts = ", ".join(
        f"try_strptime(plain, {[date_fmt + time_fmt for time_fmt in time_formats]})"
        for date_fmt in date_formats
    )
    has_valid_format = r"regexp_full_match(plain, '[^\s:]+( [^\s:]+)*( \d\d?:[0-5]\d(:[0-5]\d)?( [ap]m)?)?')"
    valid_timestamps = f"list_filter([{parse_attempts}], lambda moment: {has_valid_format} AND year(moment) BETWEEN 1900 AND 2099)"
    return f"list_transform([{with_full_year}], lambda plain: {valid_timestamps})[1]"


def to_term(date_expr: str) -> str:
    """Build an expression that maps a date to its term in the three-term calendar."""
    return f"strftime({date_expr}, '%Y') || ['10', '30', '40'][(month({date_expr}) + 3) // 4]"


def to_half_term(date_expr: str) -> str:
    """Build an expression that maps a date to its term in the half-year calendar."""
    return f"strftime({date_expr}, '%Y') || IF(month({date_expr}) <= 6, '10', '40')"


def pivot_by_event_type(agg_expr: str) -> str:
    """Build a select list that pivots an aggregate into one column per event type."""
    return ", ".join(
        f"{agg_expr} FILTER (event_type = '{event_type}') AS {event_type.lower()}"
        for event_type in EVENT_TYPES
    )


def _select_ordered_table(table: str) -> str:
    return f"SELECT * REPLACE (row_seq::BIGINT AS row_seq) FROM ({select_with_missing_as_null(table)})"


EVENT_TYPES_SQL = f"SELECT unnest({list(EVENT_TYPES)}) AS event_type"

DELIVERED_ACTIVITIES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{event_type}' AS event_type, * FROM {table}"
    for event_type, table in ACTIVITY_TABLES.items()
)

DATED_REFERRALS_SQL = rf"""
    SELECT *, CASE WHEN regexp_full_match(date_text[5:15], '[A-Z][a-z][a-z] \d\d (19|20)\d\d')
                   THEN try_strptime(date_text[5:15], '%b %d %Y')::DATE END AS referral_day
    FROM ({_select_ordered_table("referrals")})"""

DATED_ATTENDANCE_SQL = rf"""
    SELECT *, CASE WHEN regexp_full_match(date_text, '(19|20)\d\d-\d\d-\d\d')
                   THEN try_strptime(date_text, '%Y-%m-%d')::DATE END AS presentation_day
    FROM ({_select_ordered_table("presentations")})
    WHERE student_id IS NOT NULL AND presentation_day IS NOT NULL"""

ANSWERS_SQL = f"SELECT *, {parse_timestamp('date_text')} AS response_time FROM ({_select_ordered_table('outcome_survey')})"

LISTED_EXPORTS_SQL = r"""
    SELECT event_type, file_path, modified_at,
           row_number() OVER (PARTITION BY event_type ORDER BY file_path DESC) AS recency,
           list_transform(headers, lambda header: list_reduce(
               list_prepend({old_name: NULL::VARCHAR, new_name: header}, renames),
               lambda so_far, step: IF(step.old_name = so_far.new_name AND step.new_name IS NOT NULL, step, so_far)
           ).new_name) AS names
    FROM source_config JOIN export_files
      ON regexp_full_match(file_path, replace(regexp_escape(path_pattern), '\*', '[^/]*'))"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,"\r\n]*)'

EXPORT_SCAN_SQL = with_ctes(
    "SELECT event_type, record_id, file_path, well_formed, "
    + ", ".join(
        null_if_missing(
            f"IF(well_formed, fields[list_position(names, '{name}')], NULL)"
        )
        + f" AS {name}"
        for name in ("student_id", "email", "date_text", "events_name")
    )
    + " FROM split",
    listed=LISTED_EXPORTS_SQL,
    split=f"""
        SELECT *, list_transform(regexp_extract_all(',' || record_text, ',{_CSV_FIELD_PATTERN}', 1),
                      lambda field: IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields,
               regexp_full_match(record_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                   AND len(fields) <= len(names) AS well_formed
        FROM listed JOIN export_records USING (file_path)""",
)
