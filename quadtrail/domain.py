"""Domain constants shared by all jobs."""

# Maps each activity type to its input table.
ACTIVITY_TABLES = {
    "Applications": "applications",
    "Appointments": "appointments",
    "Career_Fairs": "career_fairs",
    "Events": "event_checkins",
    "Logins": "logins",
}
EVENT_TYPES = tuple(ACTIVITY_TABLES)

# Wide reports have one count column per activity type, named after it.
COUNT_COLUMNS = tuple(event_type.lower() for event_type in EVENT_TYPES)

CLASS_YEARS = ("Freshman", "Sophomore", "Junior", "Senior")

# Join key between activities and enrollment records.
STUDENT_TERM = ("student_id", "term")
