"""DuckDB reference SQL for the expected contents of the incremental tables after all merges."""

from quadtrail.reports.sql import (
    CLEAN_ENROLLMENT_SQL,
    STACK_ACTIVITIES_SQL,
    STUDENT_TERMS_SQL,
)
from quadtrail.sources.sql import (
    EXPORT_SCAN_SQL,
    LISTED_EXPORTS_SQL,
    with_ctes,
    to_term,
    parse_timestamp,
)

TERM_COUNTS_SQL = f"""
    SELECT student_id, term, event_type, count(*) AS activity_count, min(activity_time) AS first_time,
           max(activity_time) AS last_time, max(exported_on) AS last_exported_on
    FROM ({STACK_ACTIVITIES_SQL}) WHERE student_id IS NOT NULL AND activity_time IS NOT NULL GROUP BY ALL"""

STUDENT_RECORD_UPSERT_SQL = f"""
    SELECT student_id, min(term) OVER (PARTITION BY student_id) AS first_term, term AS last_term, college_year,
           college_program, college_major, gpa, fg
    FROM ({STUDENT_TERMS_SQL}) QUALIFY term = max(term) OVER (PARTITION BY student_id)"""

TIMELINE_EXPORT_MERGE_SQL = with_ctes(
    """
    SELECT term, event_type, origin, count(*) AS row_count, count(DISTINCT student_id) AS students
    FROM (FROM history UNION ALL FROM exported) JOIN clean USING (student_id, term) GROUP BY ALL""",
    clean=f"SELECT student_id, term_year || term_code AS term FROM ({CLEAN_ENROLLMENT_SQL})",
    history=f"SELECT student_id, term, event_type, 'history' AS origin FROM ({STACK_ACTIVITIES_SQL})",
    applied=f"""
        SELECT event_type, max(file_path) AS file_path FROM ({LISTED_EXPORTS_SQL})
        WHERE list_has_all(names, ['student_id', 'email', 'date_text']) GROUP BY 1""",
    exported=f"""
        SELECT student_id, {to_term("moment")} AS term, event_type, 'export' AS origin
        FROM (SELECT *, {parse_timestamp("date_text")} AS moment FROM ({EXPORT_SCAN_SQL}))
        JOIN applied USING (event_type, file_path)""",
)
