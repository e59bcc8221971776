"""Quoting for identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a string literal. `$` is also escaped so that Spark does not expand `${name}` as a variable."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_literals(values: Iterable[str]) -> str:
    """Quote strings as a comma-separated list of literals."""
    return ", ".join(map(quote_literal, values))
