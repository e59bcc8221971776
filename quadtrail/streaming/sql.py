"""Reference DuckDB SQL for the results of the streaming jobs after all input is processed."""

from quadtrail.reports.sql import REFERRAL_TIMELINE_SQL, STACK_ACTIVITIES_SQL
from quadtrail.sources.sql import EXPORT_SCAN_SQL, with_ctes, parse_timestamp

_VALID_ACTIVITIES_SQL = f"SELECT * FROM ({STACK_ACTIVITIES_SQL}) WHERE student_id IS NOT NULL AND activity_time IS NOT NULL"

DAILY_ACTIVITY_SQL = f"""
    SELECT activity_time::DATE AS activity_day, event_type,
           count(DISTINCT (student_id, activity_time, events_name)) AS activities,
           count(DISTINCT student_id) AS students
    FROM ({_VALID_ACTIVITIES_SQL}) GROUP BY ALL"""

REFERRAL_COUNTS_SQL = f"""
    SELECT email, event_type, half_term, count(*) AS active_days,
           strptime(min(engagement_day), '%Y%m%d')::DATE AS first_day,
           strptime(max(engagement_day), '%Y%m%d')::DATE AS last_day
    FROM ({REFERRAL_TIMELINE_SQL}) GROUP BY ALL"""

LOGIN_SESSIONS_SQL = with_ctes(
    """
    SELECT student_id, min(activity_time) AS session_start, max(activity_time) AS session_end, count(*) AS logins
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY student_id ORDER BY activity_time) AS visit FROM marked)
    GROUP BY student_id, visit""",
    marked=f"""
        SELECT *, activity_time - INTERVAL 30 MINUTES
                  > lag(activity_time) OVER (PARTITION BY student_id ORDER BY activity_time) AS opens
        FROM ({_VALID_ACTIVITIES_SQL}) WHERE event_type = 'Logins'""",
)

APPOINTMENT_FOLLOWUPS_SQL = with_ctes(
    """
    SELECT met.student_id, met.activity_time AS appointment_time, count(sent.activity_time) AS applications,
           min(sent.activity_time) AS first_application_time
    FROM met LEFT JOIN sent ON sent.student_id = met.student_id AND sent.activity_time > met.activity_time
     AND sent.activity_time <= met.activity_time + INTERVAL 336 HOURS
    GROUP BY ALL""",
    usable=_VALID_ACTIVITIES_SQL,
    met="SELECT DISTINCT student_id, activity_time FROM usable WHERE event_type = 'Appointments'",
    sent="SELECT DISTINCT student_id, activity_time FROM usable WHERE event_type = 'Applications'",
)

LATEST_EXPORT_COUNTS_SQL = with_ctes(
    """
    SELECT event_type, activity_day, file_path, count(*) AS activities
    FROM latest WHERE student_id IS NOT NULL AND activity_day IS NOT NULL GROUP BY ALL""",
    latest=f"""
        SELECT *, ({parse_timestamp("date_text")})::DATE AS activity_day FROM ({EXPORT_SCAN_SQL})
        QUALIFY file_path = max(file_path) OVER (PARTITION BY event_type)""",
)
