"""Input table schemas. Explicit schemas avoid an inference job per table and support streaming reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quadtrail.sources.files import escape_glob


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _activity_schema(*extra_columns: str) -> StructType:
    return StructType(
        [
            *_string_fields("student_id", "email", "date_text", *extra_columns),
            StructField("exported_on", DateType()),
        ]
    )


def _ordered_table_schema(*names: str) -> StructType:
    return StructType([StructField("row_seq", LongType()), *_string_fields(*names)])


ENROLLMENT_COLUMNS = (
    "student_id",
    "term_code_key",
    "college_year",
    "college_program",
    "college_major",
    "first_name",
    "last_name",
    "gender",
    "honors_college",
    "gpa",
    "athlete_status",
    "urm_status",
    "fg",
)

# The nine input tables for the reports.
INPUT_SCHEMAS = {
    "applications": _activity_schema("employer"),
    "appointments": _activity_schema("notes"),
    "career_fairs": _activity_schema(),
    "event_checkins": _activity_schema("events_name"),
    "logins": _activity_schema(),
    "enrollment": StructType(_string_fields(*ENROLLMENT_COLUMNS)),
    "referrals": _ordered_table_schema("email", "date_text", "completed", "student_id"),
    "presentations": _ordered_table_schema(
        "student_id", "email", "date_text", "college_program", "college_major"
    ),
    "outcome_survey": _ordered_table_schema(
        "student_id",
        "email",
        "date_text",
        "outcome",
        "internships",
        "internship_emp",
        "survey_year",
        "college_level",
        "college_program",
        "college_major",
        "gender",
        "honors_college",
        "gpa",
        "athlete_status",
        "urm_status",
    ),
}

# The three tables that describe the drop folder.
DROP_FOLDER_SCHEMAS = {
    "source_config": StructType(_string_fields("event_type", "path_pattern")).add(
        "renames", ArrayType(StructType(_string_fields("old_name", "new_name")))
    ),
    "export_files": StructType(_string_fields("file_path"))
    .add("modified_at", TimestampNTZType())
    .add("headers", ArrayType(StringType())),
    "export_records": StructType(
        [
            StructField("record_id", LongType()),
            *_string_fields("file_path", "record_text"),
        ]
    ),
}

# Manually entered sign-in sheets, which the repair step adds to the activities, and the event calendar.
OFFICE_SCHEMAS = {
    "signin_sheets": StructType(
        [*_ordered_table_schema("event_type"), *_activity_schema("events_name")]
    ),
    "event_listings": StructType(
        [StructField("listing_id", LongType()), *_string_fields("title", "term")]
    ).add("copied_from", LongType()),
}

SCHEMAS = INPUT_SCHEMAS | DROP_FOLDER_SCHEMAS | OFFICE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )
