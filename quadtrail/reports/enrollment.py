"""Clean the registrar's snapshots into the enrollment records that activities are joined to."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from quadtrail.domain import CLASS_YEARS, STUDENT_TERM
from quadtrail.functions.terms import (
    FALL,
    SUMMER,
    THREE_TERM_CALENDAR,
    WINTER,
    term_code,
    term_year,
)
from quadtrail.functions.text import null_if_missing, recode
from quadtrail.operators.columns import nullify_missing_values
from quadtrail.operators.ranking import first_per_key
from quadtrail.sources.tables import ENROLLMENT_COLUMNS

# Maps session codes to their main term. `05` does not match `5`; add it to keep that session.
SESSION_CODES = {"5": WINTER, "25": SUMMER, "35": FALL}

# Columns of a student-term record, in tie-breaking order for deduplication.
RECORD_COLUMNS = ENROLLMENT_COLUMNS[1:]


def with_term_parts(
    enrollment: DataFrame, session_codes: Mapping[str, str] = SESSION_CODES
) -> DataFrame:
    """Split `term_code_key` into `term_year` and `term_code`, mapping sessions to their main term."""
    term_parts = {
        "term_year": term_year("term_code_key"),
        "term_code": term_code("term_code_key"),
    }
    return enrollment.withColumns(term_parts).withColumn(
        "term_code", recode("term_code", session_codes, keep_unknown=True)
    )


def filter_undergraduates(enrollment: DataFrame) -> DataFrame:
    """Return the rows whose class year exactly matches one of the four undergraduate years."""
    return enrollment.filter(col("college_year").isin(*CLASS_YEARS))


def clean_enrollment(
    snapshots: DataFrame, session_codes: Mapping[str, str] = SESSION_CODES
) -> DataFrame:
    """Return distinct undergraduate rows for winter, summer and fall terms. Extra columns are preserved.

    A student can still have several rows per term, since second majors and second sessions are valid records.
    """
    valid_codes = [
        code
        for code in (*THREE_TERM_CALENDAR, *session_codes)
        if session_codes.get(code, code) in THREE_TERM_CALENDAR
    ]
    df = filter_undergraduates(snapshots).filter(
        term_code("term_code_key").isin(valid_codes)
    )
    # Apply distinct last so Spark can optimize it away when duplicates cannot affect the downstream query.
    return with_term_parts(nullify_missing_values(df), session_codes).distinct()


def key_by_student_term(enrollment: DataFrame) -> DataFrame:
    """Add the `term` key to cleaned enrollment rows and drop those without a student ID."""
    return enrollment.filter("student_id IS NOT NULL").withColumn(
        "term", concat("term_year", "term_code")
    )


def student_terms(
    enrollment: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Deduplicate to one record per undergraduate and term, so that joins cannot fan out activities.

    The main session takes precedence, with ties broken by `RECORD_COLUMNS`. Columns after the
    last requested one cannot affect the result, so they are pruned.
    """
    df = key_by_student_term(enrollment).filter(col("term_year").rlike("^[0-9]{4}"))
    if not columns:
        return df.select(*STUDENT_TERM).distinct()
    tiebreak_columns = RECORD_COLUMNS[: max(map(RECORD_COLUMNS.index, columns)) + 1]
    deduplicated_df = first_per_key(
        df.select(*STUDENT_TERM, *tiebreak_columns),
        STUDENT_TERM,
        ["term_code_key != term", *tiebreak_columns],
    )
    return deduplicated_df.select(*STUDENT_TERM, *columns)


def get_known_student_ids(snapshots: DataFrame) -> DataFrame:
    """Return the distinct student IDs in the registrar's snapshots, including non-undergraduates."""
    return (
        snapshots.select(null_if_missing("student_id").alias("student_id"))
        .dropna()
        .distinct()
    )
