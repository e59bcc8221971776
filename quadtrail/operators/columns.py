"""Helpers for renaming, selecting and cleaning columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from quadtrail.functions.quoting import quote_identifier
from quadtrail.functions.text import null_if_missing

# (old, new) header pairs, applied in order.
Renames = Sequence[tuple[str | None, str | None]]


def rename_headers(headers: Iterable[str], renames: Renames) -> list[str]:
    """Apply renames in order, so they can be chained. Matching is case-sensitive and missing names are skipped."""
    names = list(headers)
    for old, new in renames:
        if old is not None and new is not None:
            names = [new if name == old else name for name in names]
    return names


def rename_columns(df: DataFrame, renames: Renames) -> DataFrame:
    """Rename columns using `rename_headers`, keeping the first column for each duplicate name."""
    return assign_column_names(df, rename_headers(df.columns, renames))


def assign_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign column names by position, keeping the first column for each duplicate name.

    Spark resolves names case-insensitively, so `Email` collides with `email`. All canonical names
    are lowercase, so the lowercase name is kept and the other is suffixed with its position.
    """
    first_positions = {name: names.index(name) for name in names}
    lowercase_names = [name.lower() for name in first_positions]
    select_exprs = []
    for name, position in first_positions.items():
        needs_suffix = lowercase_names.count(name.lower()) > 1 and name != name.lower()
        select_exprs.append(
            f"_{position} AS {quote_identifier(f'{name}_{position}' if needs_suffix else name)}"
        )
    return df.toDF(*(f"_{position}" for position in range(len(names)))).selectExpr(
        *select_exprs
    )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that do not exist."""
    return df.select(
        *(
            quote_identifier(name)
            for name in dict.fromkeys(columns)
            if name in df.columns
        )
    )


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return df.withColumns(
        {name: null_if_missing(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain `withColumn`, Spark inlines the expression into every filter and join key that
    references the column. Generator output is never inlined, so the expression is wrapped in `explode`.
    """
    return df.withColumn(name, explode(array(expression)))
