"""Plain DuckDB SQL definitions of the expected result of each analysis."""

from quadtrail.domain import COUNT_COLUMNS
from quadtrail.reports.sql import (
    COHORT_ASSIGNMENT_SQL,
    COHORT_COUNTS_SQL,
    NORMALIZED_EMAIL_DAYS_SQL,
    LATEST_ANCHORS_SQL,
    UNPIVOT_TYPES_EXPR,
    OUTCOME_LONG_SQL,
    OUTCOME_ROSTER_SQL,
    STACK_ACTIVITIES_SQL,
    STUDENT_TERMS_SQL,
    TERM_START_EXPR,
    TIMELINE_ONE_ENROLLMENT_SQL,
)
from quadtrail.sources.sql import (
    DATED_REFERRALS_SQL,
    EVENT_TYPES_SQL,
    to_half_term,
    pivot_by_event_type,
    with_ctes,
)

REFERRAL_COMPLETION_RATES_SQL = f"""
    SELECT {to_half_term("referral_day")} AS half_term, count(DISTINCT (email, date_text)) AS bookings,
           count(DISTINCT (email, date_text)) FILTER (completed = 'true') AS completed_bookings,
           count(DISTINCT email) AS people, count(DISTINCT email) FILTER (completed = 'true') AS completed_people,
           completed_people / people AS completion_rate
    FROM ({DATED_REFERRALS_SQL}) WHERE email IS NOT NULL GROUP BY 1"""

REFERRAL_BEFORE_AFTER_SQL = with_ctes(
    """
    SELECT term, event_type, count(*) AS people, avg(days_before) AS mean_before, avg(days_after) AS mean_after,
           count(*) FILTER (days_after > days_before) AS increased,
           count(*) FILTER (days_after < days_before) AS decreased
    FROM counted GROUP BY ALL""",
    anchors=f"SELECT * FROM ({LATEST_ANCHORS_SQL}), ({EVENT_TYPES_SQL})",
    active=NORMALIZED_EMAIL_DAYS_SQL,
    counted="""
        SELECT email, term, event_type, count(*) FILTER (anchor_day - activity_day BETWEEN 1 AND 90) AS days_before,
               count(*) FILTER (activity_day - anchor_day BETWEEN 1 AND 90) AS days_after
        FROM anchors LEFT JOIN active USING (email, event_type) GROUP BY ALL""",
)

REFERRAL_TIME_TO_RETURN_SQL = with_ctes(
    "SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days_after) AS share_not_returned FROM durations",
    active=NORMALIZED_EMAIL_DAYS_SQL,
    people=f"""
        SELECT anchor_day, (SELECT max(activity_day) FROM active) AS last_day,
               (SELECT min(activity_day) FROM active
                WHERE active.email = anchors.email AND activity_day > anchor_day) AS return_day
        FROM ({LATEST_ANCHORS_SQL}) AS anchors""",
    durations="""
        SELECT days_after, (sum(count(*)) OVER (ORDER BY days_after DESC))::BIGINT AS at_risk,
               count(return_day) AS returned, count(*) - count(return_day) AS censored
        FROM (SELECT *, (coalesce(return_day, last_day) - anchor_day)::INT AS days_after FROM people)
        WHERE anchor_day < last_day GROUP BY 1""",
)

COHORT_COMPARISON_SQL = f"""
    SELECT term_code_key, event_type, count(*) FILTER (tag = 'single') AS n_single,
           count(*) FILTER (tag = 'no') AS n_no, avg(activity_count) FILTER (tag = 'single') AS mean_single,
           avg(activity_count) FILTER (tag = 'no') AS mean_no, mean_single - mean_no AS mean_difference,
           sqrt(var_samp(activity_count) FILTER (tag = 'single') / n_single
                + var_samp(activity_count) FILTER (tag = 'no') / n_no) AS std_error
    FROM (SELECT term_code_key, tag, {UNPIVOT_TYPES_EXPR} FROM ({COHORT_COUNTS_SQL})) GROUP BY 1, 2"""

COHORT_MATCHED_EFFECT_SQL = with_ctes(
    """
    SELECT college_program, event_type, count(*) AS strata, sum(singles)::BIGINT AS attendees,
           sum(nones)::BIGINT AS controls, sum(single_total) / sum(singles) AS attendee_mean,
           sum(control_mean * singles) / sum(singles) AS matched_control_mean,
           attendee_mean / nullif(matched_control_mean, 0) AS lift
    FROM matched GROUP BY 1, 2""",
    members=f"SELECT * FROM ({COHORT_ASSIGNMENT_SQL}), ({EVENT_TYPES_SQL})",
    counted=f"""
        SELECT members.*, count(*) FILTER (activity_time::DATE - {TERM_START_EXPR} BETWEEN 0 AND 364) AS activities
        FROM members LEFT JOIN ({TIMELINE_ONE_ENROLLMENT_SQL}) USING (student_id, event_type) GROUP BY ALL""",
    matched="""
        SELECT term_code_key, college_program, college_major, event_type, count(*) FILTER (tag = 'single') AS singles,
               count(*) FILTER (tag = 'no') AS nones, sum(activities) FILTER (tag = 'single') AS single_total,
               avg(activities) FILTER (tag = 'no') AS control_mean
        FROM counted WHERE college_program IS NOT NULL AND college_major IS NOT NULL
        GROUP BY ALL HAVING singles > 0 AND nones > 0""",
)

PRESENTATION_RESPONSE_CURVE_SQL = with_ctes(
    """
    SELECT week_offset, event_type, count(student_id) AS activities, count(DISTINCT student_id) AS active_students,
           active_students / nullif((SELECT count(*) FROM attendees), 0) AS active_share
    FROM grid LEFT JOIN placed USING (week_offset, event_type) GROUP BY 1, 2""",
    attendees=f"SELECT * FROM ({COHORT_ASSIGNMENT_SQL}) WHERE tag = 'single'",
    grid=f"SELECT range::INT AS week_offset, event_type FROM range(-8, 16), ({EVENT_TYPES_SQL})",
    placed=f"""
        SELECT student_id, event_type, floor((activity_time::DATE - anchor_day) / 7)::INT AS week_offset
        FROM attendees JOIN ({TIMELINE_ONE_ENROLLMENT_SQL}) USING (student_id)""",
)

OUTCOME_RATES_ROLLUP_SQL = f"""
    SELECT (3 - grouping(survey_year) - grouping(college_program) - grouping(college_major))::INT AS depth,
           survey_year, college_program, college_major, count(*) AS respondents, count(outcome) AS known_outcomes,
           count(*) FILTER (outcome = '1') AS successes, successes / nullif(known_outcomes, 0) AS success_rate,
           count(*) FILTER (internships[1] BETWEEN '1' AND '9') AS with_internship
    FROM ({OUTCOME_ROSTER_SQL}) GROUP BY ROLLUP (survey_year, college_program, college_major) HAVING count(*) > 0"""

OUTCOME_BY_ENGAGEMENT_SQL = with_ctes(
    """
    SELECT *, success_rate / (SELECT nullif(success_rate, 0) FROM rates AS base WHERE base.band = 'none'
                              AND base.event_type = rates.event_type AND base.college_year = rates.college_year) AS lift
    FROM rates""",
    rates=f"""
        SELECT event_type, college_year,
               CASE WHEN activity_count = 0 THEN 'none' WHEN activity_count <= 2 THEN 'low'
                    WHEN activity_count <= 9 THEN 'medium' ELSE 'high' END AS band,
               count(*) AS respondents, count(*) FILTER (outcome = '1') AS successes,
               successes / respondents AS success_rate
        FROM ({OUTCOME_LONG_SQL}) WHERE outcome IS NOT NULL GROUP BY 1, 2, 3""",
)

OUTCOME_CORRELATIONS_SQL = with_ctes(
    """
    SELECT college_program, event_type, count(*) AS respondents,
           median(total) FILTER (outcome = '1') AS median_success, median(total) FILTER (outcome = '0') AS median_other,
           IF(min(total) < max(total) AND min(outcome) < max(outcome), corr(total_rank, outcome_rank), NULL)
               AS rank_correlation
    FROM ranked GROUP BY 1, 2""",
    totals=f"""
        SELECT student_id, college_program, event_type, outcome, sum(activity_count)::DOUBLE AS total
        FROM ({OUTCOME_LONG_SQL}) WHERE outcome IS NOT NULL GROUP BY ALL""",
    ranked="""
        SELECT *, (rank() OVER by_total + count(*) OVER by_total) / 2 AS total_rank,
               (rank() OVER by_outcome + count(*) OVER by_outcome) / 2 AS outcome_rank
        FROM totals WINDOW by_total AS (PARTITION BY college_program, event_type ORDER BY total),
                           by_outcome AS (PARTITION BY college_program, event_type ORDER BY outcome)""",
)

LEAVERS_SQL = with_ctes(
    """
    SELECT terms.*, left(term, 4) AS leaving_year, outcome, roster.student_id IS NOT NULL AS responded
    FROM terms LEFT JOIN roster ON terms.student_id = roster.student_id
    QUALIFY term = max(term) OVER (PARTITION BY terms.student_id) AND term < max(term) OVER ()
        AND college_year = 'Senior'""",
    terms=STUDENT_TERMS_SQL,
    roster=OUTCOME_ROSTER_SQL,
)

SURVEY_RESPONSE_RATES_SQL = f"""
    SELECT leaving_year, college_program, count(*) AS leavers, count(*) FILTER (responded) AS respondents,
           respondents / leavers AS response_rate
    FROM ({LEAVERS_SQL}) GROUP BY 1, 2"""

STUDENT_TERM_ENGAGEMENT_SQL = with_ctes(
    f"""
    SELECT student_id, term, college_year, college_program, college_major, {pivot_by_event_type("count(*)")},
           count(event_type) AS activities, count(DISTINCT activity_time::DATE) AS active_days
    FROM terms LEFT JOIN stacked USING (student_id, term) WHERE term IN (SELECT term FROM stacked) GROUP BY ALL""",
    terms=STUDENT_TERMS_SQL,
    stacked=STACK_ACTIVITIES_SQL,
)

PARTICIPATION_CUBE_SQL = f"""
    SELECT coalesce(nullif(concat_ws(',', IF(grouping(term) = 0, 'term', NULL),
                                     IF(grouping(college_program) = 0, 'college_program', NULL),
                                     IF(grouping(college_year) = 0, 'college_year', NULL)), ''), 'all') AS grouped_by,
           term, college_program, college_year, count(DISTINCT student_id) AS enrolled,
           count(DISTINCT student_id) FILTER (activities > 0) AS engaged, sum(activities)::BIGINT AS activities,
           engaged / enrolled AS participation_rate
    FROM ({STUDENT_TERM_ENGAGEMENT_SQL}) GROUP BY CUBE (term, college_program, college_year) HAVING count(*) > 0"""

PARTICIPATION_GAPS_SQL = with_ctes(
    """
    SELECT *, (SELECT sum(served) / sum(enrolled) FROM rates AS rest WHERE rest.term = rates.term
               AND rest.trait = rates.trait AND rest.trait_value IS DISTINCT FROM rates.trait_value) AS others_rate
    FROM rates""",
    engagement=STUDENT_TERM_ENGAGEMENT_SQL,
    terms=STUDENT_TERMS_SQL,
    traits="""
        SELECT term, applications + appointments + career_fairs + events > 0 AS is_served,
               unnest(['gender', 'honors_college', 'athlete_status', 'urm_status', 'fg']) AS trait,
               unnest([gender, honors_college, athlete_status, urm_status, fg]) AS trait_value
        FROM engagement JOIN terms USING (student_id, term)""",
    rates="""
        SELECT term, trait, trait_value, count(*) AS enrolled, count(*) FILTER (is_served) AS served,
               served / enrolled AS served_rate
        FROM traits GROUP BY 1, 2, 3""",
)

PERSISTENCE_BY_ENGAGEMENT_SQL = with_ctes(
    f"""
    SELECT term, college_year, ({" + ".join(f"sign({name})" for name in COUNT_COLUMNS)})::INT AS types_used,
           count(*) AS students, count(back.student_id) AS returned, returned / students AS return_rate
    FROM engagement LEFT JOIN back ON back.student_id = engagement.student_id AND back.number = term::INT + 100
    WHERE term LIKE '%40' AND college_year != 'Senior' AND term::INT + 100 IN (SELECT number FROM back)
    GROUP BY 1, 2, 3""",
    engagement=STUDENT_TERM_ENGAGEMENT_SQL,
    back=f"SELECT student_id, try_cast(term AS INT) AS number FROM ({STUDENT_TERMS_SQL})",
)

ENGAGEMENT_RETENTION_SQL = with_ctes(
    """
    SELECT first_term, (place - first_place)::INT AS terms_later, cohort_size, count(*) AS enrolled,
           count(*) FILTER (activities > 0) AS active, active / enrolled AS active_rate
    FROM engagement JOIN starts USING (student_id) WHERE place >= first_place GROUP BY 1, 2, 3""",
    engagement=f"""
        SELECT *, left(term, 4)::INT * 3 + list_position(['10', '30', '40'], right(term, 2)) AS place
        FROM ({STUDENT_TERM_ENGAGEMENT_SQL})""",
    starts="""
        SELECT student_id, min(term) AS first_term, min(place) AS first_place,
               count(*) OVER (PARTITION BY min(term)) AS cohort_size
        FROM engagement WHERE activities > 0 GROUP BY 1""",
)

UNENGAGED_STUDENTS_SQL = with_ctes(
    """
    SELECT student_id, term, college_year, college_program, idle_terms, last_time, last_type, last_email
    FROM engagement JOIN idle USING (student_id) LEFT JOIN contacts USING (student_id)
    WHERE activities = 0 AND term = (SELECT max(term) FROM engagement)""",
    engagement=STUDENT_TERM_ENGAGEMENT_SQL,
    idle="""
        SELECT student_id, count(*) AS idle_terms FROM engagement
        WHERE NOT EXISTS (FROM engagement AS later WHERE later.student_id = engagement.student_id
                          AND later.term >= engagement.term AND later.activities > 0) GROUP BY 1""",
    contacts=f"""
        SELECT student_id, max(activity_time) AS last_time,
               first(event_type ORDER BY activity_time DESC, event_type) AS last_type,
               first(email ORDER BY activity_time DESC, email) FILTER (email IS NOT NULL) AS last_email
        FROM ({STACK_ACTIVITIES_SQL}) WHERE activity_time IS NOT NULL GROUP BY 1""",
)

MAJOR_HISTORY_SQL = with_ctes(
    """
    SELECT student_id, (row_number() OVER in_order)::INT AS spell_no, college_program, college_major,
           min(term) AS first_term, max(term) AS last_term, count(*) AS terms_enrolled,
           lead(min(term)) OVER in_order AS next_term
    FROM runs GROUP BY student_id, college_program, college_major, run
    WINDOW in_order AS (PARTITION BY student_id ORDER BY min(term))""",
    runs=f"""
        SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY term)
                  - row_number() OVER (PARTITION BY student_id, college_program, college_major ORDER BY term) AS run
        FROM ({STUDENT_TERMS_SQL})""",
)

ENGAGEMENT_FUNNEL_SQL = with_ctes(
    """
    SELECT start_term, stage, count(arrived) AS students, count(arrived) / count(*) AS share_of_start,
           avg(epoch(arrived) - epoch(time_1)) / 86400 AS mean_days
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage, unnest([time_1, time_2, time_3, time_4]) AS arrived FROM stage_4)
    GROUP BY 1, 2""",
    enrolled=TIMELINE_ONE_ENROLLMENT_SQL,
    stage_1="""
        SELECT student_id AS id, min(term) AS start_term, min(activity_time) AS time_1
        FROM enrolled WHERE event_type = 'Logins' GROUP BY 1""",
    **{
        f"stage_{stage}": f"""
            SELECT *, (SELECT min(activity_time) FROM enrolled WHERE student_id = id
                       AND event_type IN ({event_types}) AND activity_time > time_{stage - 1}) AS time_{stage}
            FROM stage_{stage - 1}"""
        for stage, event_types in {
            2: "'Events', 'Career_Fairs'",
            3: "'Appointments'",
            4: "'Applications'",
        }.items()
    },
)

ACTIVITY_TRANSITIONS_SQL = with_ctes(
    """
    SELECT from_type, event_type AS to_type, count(*) AS transitions, count(DISTINCT student_id) AS students,
           count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS next_share, avg(gap) / 3600 AS mean_hours
    FROM steps WHERE from_type IS NOT NULL GROUP BY 1, 2""",
    steps=f"""
        SELECT *, lag(event_type) OVER in_order AS from_type,
               epoch(activity_time) - epoch(lag(activity_time) OVER in_order) AS gap
        FROM (SELECT DISTINCT student_id, activity_time, event_type FROM ({TIMELINE_ONE_ENROLLMENT_SQL}))
        WINDOW in_order AS (PARTITION BY student_id ORDER BY activity_time, event_type)""",
)

APPLICATION_ATTRIBUTION_SQL = with_ctes(
    """
    SELECT sent.*, event_type AS touch_type, activity_time AS touch_time, events_name AS touch_name
    FROM sent LEFT JOIN touches ON sent.student_id = touches.student_id
     AND activity_time BETWEEN application_time - INTERVAL 720 HOURS AND application_time
    QUALIFY row_number() OVER (PARTITION BY sent.student_id, application_time
                               ORDER BY activity_time DESC, event_type, events_name) = 1""",
    enrolled=TIMELINE_ONE_ENROLLMENT_SQL,
    touches="SELECT * FROM enrolled WHERE event_type IN ('Appointments', 'Career_Fairs', 'Events')",
    sent="""
        SELECT student_id, activity_time AS application_time, count(*) AS applications
        FROM enrolled WHERE event_type = 'Applications' GROUP BY ALL""",
)

ROLLING_ACTIVE_STUDENTS_SQL = with_ctes(
    """
    SELECT activity_day, count(DISTINCT student_id) FILTER (days_ago < 1) AS active_1d,
           count(DISTINCT student_id) FILTER (days_ago < 7) AS active_7d, count(DISTINCT student_id) AS active_28d
    FROM (SELECT *, unnest(range(28))::INT AS days_ago FROM calendar)
    LEFT JOIN active ON active_on = activity_day - days_ago GROUP BY 1""",
    active=f"SELECT DISTINCT student_id, activity_time::DATE AS active_on FROM ({TIMELINE_ONE_ENROLLMENT_SQL})",
    calendar="""
        SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS activity_day
        FROM active""",
)

TOP_EVENTS_PER_TERM_SQL = with_ctes(
    """
    SELECT term, (row_number() OVER (PARTITION BY term ORDER BY count(DISTINCT student_id) DESC, event_title))::INT
               AS event_rank,
           event_title, count(DISTINCT student_id) AS students, count(DISTINCT held_on) AS days_held,
           count(DISTINCT student_id) FILTER (held_on = first_day) AS newcomers
    FROM visits GROUP BY term, event_title QUALIFY event_rank <= 10""",
    visits=f"""
        SELECT student_id, term, lower(trim(events_name, ' ')) AS event_title, activity_time::DATE AS held_on,
               min(activity_time::DATE) OVER (PARTITION BY student_id) AS first_day
        FROM ({TIMELINE_ONE_ENROLLMENT_SQL}) WHERE trim(events_name, ' ') != ''""",
)

FREQUENT_EVENT_SETS_SQL = with_ctes(
    """
    SELECT titles, len(titles)::INT AS set_size, count(*) AS students, count(*) / (FROM everyone) AS support,
           count(*) / (FROM everyone) / min(by_chance) AS lift
    FROM (FROM size_2 UNION ALL FROM size_3 UNION ALL FROM size_4) GROUP BY titles""",
    attended=f"""
        SELECT DISTINCT student_id, lower(trim(events_name, ' ')) AS title
        FROM ({STACK_ACTIVITIES_SQL}) WHERE student_id IS NOT NULL AND title != ''""",
    everyone="SELECT count(DISTINCT student_id) FROM attended",
    needed="SELECT greatest(5, (FROM everyone) / 100)",
    size_1="""
        SELECT student_id, [title] AS titles, count(*) OVER (PARTITION BY title) / (FROM everyone) AS by_chance
        FROM attended QUALIFY count(*) OVER (PARTITION BY title) >= (FROM needed)""",
    **{
        f"size_{size}": f"""
            SELECT student_id, head.titles || tail.titles AS titles, head.by_chance * tail.by_chance AS by_chance
            FROM size_{size - 1} AS head JOIN size_1 AS tail USING (student_id) WHERE head.titles[-1] < tail.titles[1]
            QUALIFY count(*) OVER (PARTITION BY head.titles, tail.titles) >= (FROM needed)"""
        for size in (2, 3, 4)
    },
)
