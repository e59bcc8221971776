"""DuckDB reference queries for the ingestion, audit and repair jobs."""

from quadtrail.domain import EVENT_TYPES
from quadtrail.reports.sql import (
    CLEAN_ENROLLMENT_SQL,
    STACK_ACTIVITIES_SQL,
    TIMED_TIMELINE_SQL,
)
from quadtrail.sources.sql import (
    DATED_REFERRALS_SQL,
    DELIVERED_ACTIVITIES_SQL,
    EXPORT_SCAN_SQL,
    LISTED_EXPORTS_SQL,
    null_if_missing,
    with_ctes,
    parse_timestamp,
    parse_candidate_timestamps,
)
from quadtrail.sources.tables import ENROLLMENT_COLUMNS, INPUT_SCHEMAS

_KNOWN_STUDENTS_SQL = f"SELECT DISTINCT student_id FROM enrollment WHERE {null_if_missing('student_id')} IS NOT NULL"

LATEST_EXPORT_SCAN_SQL = with_ctes(
    "SELECT scanned.* FROM scanned JOIN listed USING (event_type, file_path) WHERE recency = 1",
    scanned=EXPORT_SCAN_SQL,
    listed=LISTED_EXPORTS_SQL,
)

INGEST_ENGAGEMENTS_SQL = with_ctes(
    f"""
    SELECT event_type, record_id, file_path, student_id, email, events_name, {parse_timestamp("date_text")} AS activity_time,
           year(activity_time)::INT AS activity_year, month(activity_time)::INT AS activity_month
    FROM scanned JOIN listed USING (event_type, file_path)
    WHERE recency = 1 AND well_formed AND list_has_all(names, ['student_id', 'email', 'date_text'])""",
    scanned=EXPORT_SCAN_SQL,
    listed=LISTED_EXPORTS_SQL,
)

EXPORT_VALIDATION_SQL = with_ctes(
    """
    SELECT event_type, file_path, recency = 1 AS is_latest, absent_columns, count(record_id) AS record_count,
           count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (well_formed AND student_id IS NULL) AS no_student,
           count(*) FILTER (student_id IS NOT NULL AND moment IS NULL) AS bad_date,
           count(*) FILTER (student_id IS NOT NULL AND moment IS NOT NULL) AS accepted
    FROM checked LEFT JOIN scanned USING (event_type, file_path) GROUP BY ALL""",
    scanned=f"SELECT *, {parse_timestamp('date_text')} AS moment FROM ({EXPORT_SCAN_SQL})",
    checked=f"""
        SELECT *, concat_ws(',', IF(list_contains(names, 'date_text'), NULL, 'date_text'),
                            IF(list_contains(names, 'email'), NULL, 'email'),
                            IF(list_contains(names, 'student_id'), NULL, 'student_id')) AS absent_columns
        FROM ({LISTED_EXPORTS_SQL})""",
)

SNAPSHOT_DIFF_SQL = with_ctes(
    """
    SELECT event_type, student_id, email, date_text, events_name,
           count(*) FILTER (recency = 2) AS old_count, count(*) FILTER (recency = 1) AS new_count,
           CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'recounted' END AS change_kind
    FROM scanned JOIN listed USING (event_type, file_path) WHERE well_formed
    GROUP BY 1, 2, 3, 4, 5 HAVING old_count != new_count""",
    scanned=EXPORT_SCAN_SQL,
    listed=LISTED_EXPORTS_SQL,
)

MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(raw) AS null_count, count(raw) - count(kept) AS token_count,
           count(*) FILTER (kept != trim(kept, ' ')) AS padded_count, count(DISTINCT kept) AS distinct_count,
           max(length(kept))::INT AS max_length
    FROM (SELECT {column} AS raw, {null_if_missing(column)} AS kept FROM {table})"""
    for table, schema in INPUT_SCHEMAS.items()
    for column in schema.names
    if column not in ("row_seq", "exported_on")
)

DATE_FORM_PROFILE_SQL = with_ctes(
    """
    SELECT event_type, date_form, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS row_share,
           min(moment) AS first_time, max(moment) AS last_time
    FROM classified GROUP BY 1, 2""",
    classified=f"""
        SELECT event_type, {parse_timestamp("date_text")} AS moment,
               CASE WHEN {null_if_missing("date_text")} IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
                    WHEN date_text LIKE '%/%' THEN 'slash' WHEN date_text LIKE '%,%' THEN 'named'
                    WHEN date_text LIKE '%-%' THEN 'iso' ELSE 'compact' END AS date_form
        FROM ({DELIVERED_ACTIVITIES_SQL})""",
)

LATE_DELIVERY_PROFILE_SQL = with_ctes(
    """
    SELECT event_type, term, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
           count(*) FILTER (exported_on > term_end) AS after_term_rows,
           list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM delays GROUP BY ALL""",
    delays=f"""
        SELECT *, (exported_on - activity_time::DATE)::INT AS delay,
               (left(term, 4) || CASE right(term, 2) WHEN '10' THEN '-04-30' WHEN '30' THEN '-08-31'
                                      ELSE '-12-31' END)::DATE AS term_end
        FROM ({STACK_ACTIVITIES_SQL}) WHERE activity_time IS NOT NULL""",
)

DAILY_VOLUME_ANOMALIES_SQL = with_ctes(
    """
    SELECT *, CASE WHEN baseline IS NULL OR baseline < 5 THEN 'unrated' WHEN row_count = 0 THEN 'gap'
                   WHEN row_count > 3 * baseline THEN 'spike' ELSE 'normal' END AS flag
    FROM rated""",
    dated=f"""
        SELECT event_type, activity_time::DATE AS activity_day, count(*) AS seen
        FROM ({STACK_ACTIVITIES_SQL}) WHERE activity_time IS NOT NULL GROUP BY ALL""",
    calendar="""
        SELECT event_type,
               unnest(generate_series(min(activity_day), max(activity_day), INTERVAL 1 DAY))::DATE AS activity_day
        FROM dated GROUP BY event_type""",
    rated="""
        SELECT event_type, activity_day, coalesce(seen, 0) AS row_count,
               IF(count(*) OVER earlier = 8, median(coalesce(seen, 0)) OVER earlier, NULL) AS baseline
        FROM calendar LEFT JOIN dated USING (event_type, activity_day)
        WINDOW earlier AS (PARTITION BY event_type, dayofweek(activity_day) ORDER BY activity_day
                           ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)""",
)

TIMELINE_LOSS_AUDIT_SQL = with_ctes(
    """
    SELECT event_type,
           CASE WHEN student_id IS NULL THEN 'no_student' WHEN activity_time IS NULL THEN 'bad_date'
                WHEN student_id NOT IN (FROM known) THEN 'unknown_student'
                WHEN student_id NOT IN (SELECT student_id FROM clean WHERE student_id IS NOT NULL)
                    THEN 'never_undergraduate'
                WHEN matches = 0 THEN 'not_enrolled' WHEN matches = 1 THEN 'kept' ELSE 'multiplied' END AS fate,
           count(*) AS activity_rows, sum(matches)::BIGINT AS timeline_rows, count(DISTINCT student_id) AS students
    FROM counted GROUP BY 1, 2""",
    known=_KNOWN_STUDENTS_SQL,
    clean=CLEAN_ENROLLMENT_SQL,
    counted=f"""
        SELECT *, (SELECT count(*) FROM clean
                   WHERE clean.student_id = stacked.student_id AND term_year || term_code = stacked.term) AS matches
        FROM ({STACK_ACTIVITIES_SQL}) AS stacked""",
)

ENROLLMENT_CONFLICTS_SQL = with_ctes(
    """
    SELECT conflicts.*, count(event_type) AS activities, count(event_type) * (enrollment_rows - 1) AS surplus_rows
    FROM conflicts LEFT JOIN stacked USING (student_id, term) GROUP BY 1, 2, 3, 4""",
    stacked=STACK_ACTIVITIES_SQL,
    conflicts=f"""
        SELECT student_id, term_year || term_code AS term, count(*) AS enrollment_rows, concat_ws(',',
               {", ".join(f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in sorted(ENROLLMENT_COLUMNS))}
               ) AS differing_columns
        FROM ({CLEAN_ENROLLMENT_SQL}) WHERE student_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1""",
)

REFERRAL_MATCH_AUDIT_SQL = with_ctes(
    """
    SELECT email, referral_rows,
           CASE WHEN email IN (SELECT email FROM timeline) THEN 'exact'
                WHEN address IN (SELECT address FROM timeline) THEN 'folded'
                WHEN address IN (SELECT lower(trim(email, ' ')) FROM stacked) THEN 'off_timeline'
                ELSE 'unknown' END AS match_kind,
           (SELECT count(DISTINCT student_id) FROM timeline WHERE timeline.address = referred.address) AS students
    FROM referred""",
    stacked=STACK_ACTIVITIES_SQL,
    timeline=f"SELECT student_id, email, lower(trim(email, ' ')) AS address FROM ({TIMED_TIMELINE_SQL})",
    referred=f"""
        SELECT email, lower(trim(email, ' ')) AS address, count(*) AS referral_rows
        FROM ({DATED_REFERRALS_SQL}) WHERE completed = 'true' AND email IS NOT NULL GROUP BY ALL""",
)

_DEDUPED_SQL = """
    SELECT event_type, student_id, activity_time, events_name,
           first(email ORDER BY email IS NULL, exported_on, email) AS email,
           min(exported_on) AS first_exported_on, count(*) AS copies
    FROM identified WHERE student_id IS NOT NULL AND activity_time IS NOT NULL GROUP BY ALL"""

DEDUPE_ACTIVITIES_SQL = with_ctes(_DEDUPED_SQL, identified=STACK_ACTIVITIES_SQL)

_RECOVERED_IDS_SQL = with_ctes(
    """
    SELECT lost.*, coalesce(by_format.id, by_email.id) AS recovered_id,
           CASE WHEN by_format.id IS NOT NULL THEN 'id_format' WHEN by_email.id IS NOT NULL THEN 'email'
                ELSE 'none' END AS recovered_by
    FROM lost LEFT JOIN by_format ON bare = ltrim(trim(student_id, ' '), '0') AND bare != ''
              LEFT JOIN by_email ON address = lower(trim(email, ' ')) AND address != ''""",
    known=_KNOWN_STUDENTS_SQL,
    lost="""
        SELECT student_id, email, count(*) AS activity_rows
        FROM stacked ANTI JOIN known USING (student_id) GROUP BY ALL""",
    by_format="""
        SELECT ltrim(trim(student_id, ' '), '0') AS bare, min(student_id) AS id
        FROM known GROUP BY 1 HAVING count(*) = 1""",
    by_email="""
        SELECT lower(trim(email, ' ')) AS address, min(student_id) AS id
        FROM stacked SEMI JOIN known USING (student_id) GROUP BY 1 HAVING count(DISTINCT student_id) = 1""",
)

RECOVER_STUDENT_IDS_SQL = with_ctes(
    f"FROM ({_RECOVERED_IDS_SQL})", stacked=STACK_ACTIVITIES_SQL
)

_SERIAL_DATE_EXPR = r"""CASE WHEN regexp_full_match(date_text, ' *\d{5} *')
                   THEN [TIMESTAMP '1899-12-30' + to_days(trim(date_text)::INT)] END"""

UNAMBIGUOUS_ACTIVITIES_SQL = with_ctes(
    f"""
    SELECT event_type, {null_if_missing("student_id")} AS student_id, {null_if_missing("email")} AS email,
           {null_if_missing("events_name")} AS events_name, exported_on,
           coalesce({parse_timestamp("date_text")}, IF(len(timely) = 1, timely[1], NULL)) AS activity_time
    FROM guessed""",
    taken=f"{DELIVERED_ACTIVITIES_SQL} UNION ALL BY NAME FROM signin_sheets WHERE event_type IN {EVENT_TYPES}",
    guessed=f"""
        SELECT *, list_distinct(list_filter(coalesce({_SERIAL_DATE_EXPR}, {parse_candidate_timestamps("date_text")}),
                                            lambda reading: exported_on - reading::DATE BETWEEN 0 AND 7)) AS timely
        FROM taken""",
)

REPAIRED_ACTIVITIES_SQL = with_ctes(
    _DEDUPED_SQL,
    stacked=UNAMBIGUOUS_ACTIVITIES_SQL,
    recovered=_RECOVERED_IDS_SQL,
    identified="""
        SELECT stacked.* REPLACE (coalesce(recovered_id, stacked.student_id) AS student_id)
        FROM stacked LEFT JOIN recovered ON stacked.student_id IS NOT DISTINCT FROM recovered.student_id
                                        AND stacked.email IS NOT DISTINCT FROM recovered.email""",
)

IDENTITY_CLUSTERS_SQL = with_ctes(
    """
    SELECT origin AS student_id, min(target) AS cluster_id, count(DISTINCT target) AS id_count,
           count(DISTINCT email) AS email_count
    FROM reachable LEFT JOIN usable ON usable.student_id = target GROUP BY 1""",
    seen=f"""
        SELECT DISTINCT student_id, lower(trim(email, ' ')) AS email
        FROM ({STACK_ACTIVITIES_SQL}) WHERE student_id IS NOT NULL""",
    usable="SELECT * FROM seen WHERE email != '' QUALIFY count(*) OVER (PARTITION BY email) <= 10",
    reachable="""
        WITH RECURSIVE walk AS (
            SELECT DISTINCT student_id AS origin, student_id AS target FROM seen
            UNION
            SELECT origin, there.student_id
            FROM walk JOIN usable AS here ON here.student_id = target JOIN usable AS there USING (email))
        FROM walk""",
)
