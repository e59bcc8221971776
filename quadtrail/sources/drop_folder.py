"""Drop folder ingestion: dated, cumulative CSV exports of the current term, stored as raw records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, desc, expr, inline, when

from quadtrail.functions.csv_text import csv_field, csv_fields
from quadtrail.functions.quoting import quote_literal, quote_literals
from quadtrail.functions.text import null_if_missing
from quadtrail.operators.columns import Renames, with_column_evaluated_once
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import top_per_key

FIELDS = ("student_id", "email", "date_text", "events_name")
REQUIRED_FIELDS = ("date_text", "email", "student_id")

# The source config is maintained by hand, so a larger table indicates an error such as a wrong path.
MAX_SOURCES = 1000


@dataclass(frozen=True)
class SourceConfig:
    """Configuration for one activity feed. In `path_pattern`, `*` matches any characters except `/`."""

    event_type: str
    path_pattern: str
    renames: Renames = ()


def read_sources(source_config_df: DataFrame) -> list[SourceConfig]:
    """Load the source config table, which has one row per feed."""
    rows = source_config_df.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"source_config has more than {MAX_SOURCES} rows")
    return [
        SourceConfig(
            row.event_type,
            row.path_pattern,
            [tuple(pair) for pair in row.renames if pair],
        )
        for row in rows
    ]


def list_exports(
    sources: Sequence[SourceConfig], export_files_df: DataFrame
) -> DataFrame:
    """Return one row per source and matching file, with the source's renames applied to `headers`.

    `absent_columns` lists the required fields missing from the file.
    """
    null_match_expr = "CAST(NULL AS STRUCT<event_type: STRING, headers: ARRAY<STRING>>)"
    source_matches = array_compact(
        array(expr(null_match_expr), *map(_build_source_match, sources))
    )
    return export_files_df.select(
        inline(source_matches), "file_path", "modified_at"
    ).selectExpr(
        "*",
        f"array_except(array({quote_literals(REQUIRED_FIELDS)}), headers) AS absent_columns",
    )


def _build_source_match(source: SourceConfig) -> Column:
    path_regex = (
        r"\A" + "[^/]*".join(map(re.escape, source.path_pattern.split("*"))) + r"\z"
    )
    headers_expr = "headers"
    for old, new in source.renames:
        if old is not None and new is not None:
            headers_expr = f"transform({headers_expr}, name -> IF(name = {quote_literal(old)}, {quote_literal(new)}, name))"
    match_expr = f"named_struct('event_type', {quote_literal(source.event_type)}, 'headers', {headers_expr})"
    return expr(
        f"CASE WHEN file_path RLIKE {quote_literal(path_regex)} THEN {match_expr} END"
    )


def get_latest_exports(exports_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest `count` exports per source, ranked by descending path; `recency` is 1 for the latest.

    Modification times are ignored because a restored old file would appear to be the newest.
    """
    return top_per_key(
        exports_df, ["event_type"], [desc("file_path")], count, "recency"
    )


def filter_records_by_exports(
    records_df: DataFrame, exports_df: DataFrame
) -> DataFrame:
    """Filter records to a few export files per source, using a predicate that is pushed down to the scan."""
    return records_df.filter(
        col("file_path").isin(
            [row.file_path for row in exports_df.select("file_path").collect()]
        )
    )


def parse_records(
    records_df: DataFrame, exports_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse raw CSV records into the canonical `FIELDS`, using each file's header layout.

    A record that violates the quoting rules or has more fields than its file has headers gets null
    fields and `well_formed` set to false. For duplicate headers, the leftmost is used. Records from
    files not in `exports_df` are dropped. `carry` lists extra `exports_df` columns to pass through.
    """
    layouts_df = exports_df.selectExpr(
        "file_path",
        "event_type",
        *carry,
        "size(headers) AS _width",
        *(
            f"CAST(array_position(headers, '{name}') - 1 AS INT) AS _at_{name}"
            for name in FIELDS
        ),
    )
    split_df = with_column_evaluated_once(
        skew_safe_join(records_df, layouts_df, ["file_path"]),
        "_fields",
        csv_fields("record_text"),
    )
    return (
        split_df.withColumn(
            "well_formed", expr("_fields IS NOT NULL AND size(_fields) <= _width")
        )
        .withColumns(
            {
                name: when(col("well_formed"), csv_field("_fields", f"_at_{name}"))
                for name in FIELDS
            }
        )
        .withColumns({name: null_if_missing(name) for name in FIELDS})
        .select(
            "event_type",
            "record_id",
            "file_path",
            "well_formed",
            *FIELDS,
            "record_text",
            *carry,
        )
    )
