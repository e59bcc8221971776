"""Generate edge-case input tables with many ties, boundary values and malformed data.

All names, addresses and corrupted values are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from quadtrail.domain import ACTIVITY_TABLES, CLASS_YEARS
from quadtrail.functions.text import MISSING_TOKENS
from quadtrail.reports.outcome import SUCCESS_FLAGS

STUDENT_IDS = [f"{number:09d}" for number in range(1, 37)]
EDGE_CASE_IDS = [
    "0",
    "000",
    "7",
    "07",
    " 000000003",
    "000000004 ",
    "12",
    "nan ",
    "é1",
    "000000005\n",
    "  ",
    '"',
    "999",
]
EDGE_CASE_EMAILS = [
    "  ",
    "desk@x.example",
    "DESK@x.example ",
    "Ünï@x.example",
    "ünï@x.example",
    "😀@x",
    "～@x",
    'a"b,c\\@x',
]
EDGE_CASE_TEXTS = [
    " padded ",
    'O\'Neil, "Jr"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    '\\"',
    "#1",
    "na",
    "\t",
    "0",
]
TITLES = [
    "Resume Clinic",
    "RESUME CLINIC ",
    "Café Night",
    "CAFÉ NIGHT",
    "Mixer",
    "Panel",
    'Fair, "big"',
    "  ",
]
EDGE_CASE_TERM_KEYS = [
    "5",
    "10",
    "2025",
    "FA23",
    "TERM40",
    "2023-40",
    "2024 10",
    "000040",
    "999940",
    "202405",
    "٢٠٢٣40",
]
EDGE_CASE_DATES = [
    "TBD",
    "45123",
    "2023-02-30",
    "2/29/2023",
    "20221340",
    "1899-12-31",
    "2100-01-01",
    "2024-03-05 24:00:00",
    "2024-03-05 23:59:60",
    "2024-03-05 14:07",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05Z",
    "2024-03-05T14:07:09+0500",
    "2024-03-05 14:07:09.5",
    "3/5/24",
    "3/5/2024 0:07 AM",
    "3/5/2024 13:07 PM",
    "3/5/2024 2:07 pm",
    "13/5/2024",
    "0/5/2024",
    "mar 5, 2024",
    "March 5, 2024",
    "Mar 0, 2024",
    "２０２４0305",
]
# Term and half-year boundaries, a leap day, and hours skipped or repeated by DST transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2022, 9, 1),
    datetime(2023, 1, 1),
    datetime(2023, 5, 1),
    datetime(2023, 7, 1),
    datetime(2023, 9, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 1),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -1, 1, 1800, 1801, 3600, 43200, -86400, 86400)
]
DAY_OFFSETS = [timedelta(days=days) for days in (0, 0, 0, 7, 14, 28, 30, 90, -90)]

SOURCES = [
    (
        "Logins",
        "drop/logins_*.csv",
        [("Account", "Number"), ("Number", "student_id"), ("When", "date_text")],
    ),
    (
        "Events",
        "drop/ev(1)+[a]_*.csv",
        [None, (None, "email"), ("email", None), ("It's\\", "events_name")],
    ),
    (
        "Applications",
        "drop/*_2.csv",
        [("When", "date_text"), ("Number", "student_id"), ("Mail", "email")],
    ),
    ("Appointments", "drop/appointments_*", []),
    ("Career_Fairs", "nowhere/*", []),
]
FILE_HEADERS = {
    "drop/logins_1.csv": ["Number", "email", "When"],
    "drop/logins_2.csv": ["When", "Account", "Number", "Mail", "email"],
    "drop/logins_10.csv": ["When", "Email", "Number"],
    "drop/logins_3xcsv": ["Number", "email", "When"],
    "drop/logins_old/9.csv": ["Number", "email", "When"],
    "drop/ev(1)+[a]_1.csv": ["student_id", None, "email", "date_text", "It's\\"],
    "drop/ev(1)+[a]_.csv": [],
    "drop/appointments_～": ["student_id", "email", "date_text"],
    "drop/appointments_😀": ["student_id", "date_text"],
}
MALFORMED_RECORDS = [
    'a"b,c',
    '"open,c',
    '"a"b,c',
    ' "a",b',
    "a\nb,c",
    "a,b\r",
    '"""',
    "a,b,c,d,e,f,g",
    "",
    ",",
    '""',
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all fourteen input tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    tables = {
        name: generator.repeat(generator.activity, 700)
        for name in ACTIVITY_TABLES.values()
    }
    tables["enrollment"] = generator.repeat(generator.snapshot, 450)
    row_factories = {
        "referrals": generator.referral,
        "presentations": generator.presentation,
        "outcome_survey": generator.answer,
    }
    for name, row_factory in row_factories.items():
        rows = generator.repeat(row_factory, 40 if name == "presentations" else 110)
        tables[name] = [
            row | {"row_seq": row_seq}
            for row, row_seq in zip(rows, generator.sample(range(999), len(rows)))
        ]
    tables["source_config"] = SOURCES
    tables["export_files"] = [
        (path, generator.moment(), headers) for path, headers in FILE_HEADERS.items()
    ]
    tables["export_files"].append(
        ("drop/logins_0.csv", generator.moment(), FILE_HEADERS["drop/logins_1.csv"])
    )
    tables["export_records"] = [
        (index, *record)
        for index, record in enumerate(generator.repeat(generator.record, 600))
    ]
    tables["signin_sheets"] = [
        row | {"row_seq": row_seq}
        for row_seq, row in enumerate(generator.repeat(generator.sheet_line, 900))
    ]
    return tables


class _RandomDataGenerator(random.Random):
    def repeat(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def dirty(self, value, edge_cases=EDGE_CASE_TEXTS):
        return self.choices(
            [value, self.choice(edge_cases), self.choice(MISSING_TOKENS), None],
            [85, 8, 4, 3],
        )[0]

    def moment(self):
        return (
            self.choice(BOUNDARY_TIMESTAMPS)
            + self.choice(TIME_OFFSETS)
            + self.choice(DAY_OFFSETS)
        )

    def date_text(self):
        timestamp = self.moment()
        date_format = self.choice(
            [
                "%Y-%m-%d %H:%M:%S",
                "%Y-%m-%dT%H:%M:%SZ",
                "%Y-%m-%dT%H:%M:%S+14:00",
                "%Y-%m-%d %H:%M:%S -0500",
                "%Y-%m-%d",
                "%m/%d/%Y %H:%M:%S",
                f"{timestamp.month}/{timestamp.day}/%Y {timestamp.hour}:%M",
                "%m/%d/%Y %I:%M:%S %p",
                f"{timestamp.month}/{timestamp.day}/%Y",
                "%Y%m%d",
                f"%b {timestamp.day}, %Y",
                "%b %d, %Y",
            ]
        )
        return self.dirty(timestamp.strftime(date_format), EDGE_CASE_DATES)

    def person(self):
        student_id = STUDENT_IDS[0] if self.random() < 0.3 else self.choice(STUDENT_IDS)
        email_owner_id = int(student_id) + (self.random() < 0.004)
        email = self.choices(
            [f"s{email_owner_id}@x.example", f" S{email_owner_id}@X.example"], [9, 1]
        )[0]
        return {
            "student_id": self.dirty(student_id, EDGE_CASE_IDS),
            "email": self.dirty(email, EDGE_CASE_EMAILS),
        }

    def background(self):
        choices_by_column = {
            "college_program": ["Arts", "Health"],
            "college_major": ["A", "A", "b"],
            "gender": "FMX",
            "fg": "YNz",
            "honors_college": "YN",
            "athlete_status": "YN",
            "urm_status": "YN",
            "gpa": ["3.25", "3,25", "pending"],
            "first_name": ["Zoë"],
            "last_name": ["Ash"],
        }
        return {
            column: self.dirty(self.choice(choices))
            for column, choices in choices_by_column.items()
        }

    def activity(self):
        return self.person() | {
            "date_text": self.date_text(),
            "events_name": self.dirty(self.choice(TITLES)),
            "employer": self.dirty("Works"),
            "notes": self.choice(EDGE_CASE_TEXTS) * self.choice([1, 1, 1, 500]),
            "exported_on": date(2023, 1, 1)
            + timedelta(days=self.choice([0, 119, 120, 365, 366, 900])),
        }

    def sheet_line(self):
        timestamp = self.moment()
        date_format = self.choice(
            [
                "%m/%d/%y",
                "%d.%m.%Y",
                "%m-%d-%Y",
                "%Y/%m/%d",
                "%Y-%m-%d",
                "%B %d, %Y",
                "%b %d %y",
                "%d %B %Y",
                "%d-%b-%y",
                "%y/%m/%d",
                "%d/%m-%Y",
                "%B %d",
                "%A %d %B %Y",
                " %Y%m%d",
                str((timestamp - datetime(1899, 12, 30)).days),
            ]
        )
        time_format = self.choice(
            [
                "",
                "",
                " ",
                " %H:%M",
                " %I:%M %p",
                " %H:%M:%S UTC",
                " %I:%M:%S %p gmt",
                " UTC",
                " 25:00",
            ]
        )
        return self.activity() | {
            "event_type": self.dirty(
                self.choice(list(ACTIVITY_TABLES)), ["events", "Drop-in"]
            ),
            "date_text": self.dirty(
                timestamp.strftime(date_format + time_format), EDGE_CASE_DATES
            ),
            "exported_on": timestamp.date()
            + timedelta(days=self.choice([-1, 0, 1, 1, 7, 8, 90])),
        }

    def snapshot(self):
        term_code = self.choice(["10", "10", "30", "40", "40", "25", "35", "50"])
        term_key = self.choice(["2022", "2023", "2023", "2024"]) + term_code
        return (
            self.person()
            | self.background()
            | {
                "student_id": self.dirty(
                    self.choice(STUDENT_IDS[:-1]),
                    EDGE_CASE_IDS[:4] + EDGE_CASE_IDS[-5:-1],
                ),
                "term_code_key": self.dirty(term_key, EDGE_CASE_TERM_KEYS),
                "college_year": self.dirty(
                    self.choice([*CLASS_YEARS, "Freshman"]),
                    ["Graduate", "senior", "Junior "],
                ),
            }
        )

    def referral(self):
        date_text = self.moment().strftime("%a %b %d %Y %H:%M:%S GMT-0400")
        edge_case_dates = [
            "Zzz Feb 30 2023",
            "Wed Mar 5 2024 09",
            "😀😀😀😀Mar 05 2023",
            "Wed mar 05 2024",
            "Wed Mar 05 1899",
            "x",
        ]
        return self.person() | {
            "date_text": self.dirty(
                self.dirty(date_text, edge_case_dates), edge_case_dates
            ),
            "completed": self.dirty("true", ["TRUE", "false", "true "]),
        }

    def presentation(self):
        return (
            self.person()
            | self.background()
            | {"date_text": self.dirty(str(self.moment().date()), ["20230901"])}
        )

    def answer(self):
        return (
            self.person()
            | self.background()
            | {
                "date_text": self.date_text(),
                "outcome": self.dirty(self.choice(list(SUCCESS_FLAGS))),
                "internships": self.dirty(self.choice(["0", "0", "2", "3+", "0.0"])),
                "internship_emp": self.choice(["Works", "NA", None, " "]),
                "survey_year": self.dirty(self.choice(["2023", "2024"])),
                "college_level": self.dirty(
                    "Undergraduate", ["Graduate", "undergraduate"]
                ),
            }
        )

    def record(self):
        path = self.choice([*FILE_HEADERS, "drop/logins_9.csv"])
        if self.random() < 0.15:
            return path, self.choice(MALFORMED_RECORDS)
        row = self.activity()
        row |= {
            "Account": row["student_id"],
            "Number": row["student_id"],
            "When": row["date_text"],
        }
        fields = [
            row.get(header, row["notes"]) or ""
            for header in FILE_HEADERS.get(path, ["email"])
        ]
        escaped_fields = [
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set(',"\r\n') or self.random() < 0.1
                else field
            )
            for field in fields
        ]
        return path, ",".join(escaped_fields[: self.choice([9, 9, 9, 9, 2])])
