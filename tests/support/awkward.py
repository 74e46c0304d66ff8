"""Generators for small tables with boundary values, malformed values and one skewed key each.

All data, including the corrupted journal lines, is synthetic.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import NAN, Record, at

SKEWED_ID = 7
IDS = [*range(1, 120), -5, 0, 2**40, 2**63 - 1, -(2**63), None, None, None]
# The last two labels sort one way by code point and the other way in UTF-16.
LABELS = ["Sales", "sales", " Sales", "Café", "Café", "", None, "～", "\U0001f600"]
DEPARTMENTS = ["Engineering"] * 9 + LABELS
SKILLS = ["Query Tuning", "SQL", "Spark", "R"] * 4 + [
    "query tuning",
    "Query Tuning II",
    *LABELS,
]
LEVELS = ["3"] * 12 + [
    "10",
    "07",
    " 5 ",
    "\t6\n",
    "+2",
    "-1",
    "4.0",
    "L4",
    "٣",
    "9" * 11,
    None,
]
OFFICE_CODES = ["NYC", "NYC", "NYC", "KTM", "YYT", "TBD", "nyc", "NYC ", "", None]
LONG_SKILL_LIST = [f"Skill {number}" for number in range(40)]

RECORD_VALUES = {
    "name": [
        "Ada",
        "Bo",
        "Cy",
        "ada",
        " Ada ",
        "",
        "Zoë \U0001f600",
        'say "hi"\n',
        None,
    ],
    "age": [-1, 17, 18, 24, 25, 39, 40, 59, 60, 80, 81, 2**31 - 1, None],
    "salary": [60_000.0] * 6
    + [
        -1.0,
        -0.0,
        0.0,
        0.01,
        30_000.0,
        49_999.99,
        50_000.0,
        60_000.5,
        60_001.0,
        75_000.0,
    ]
    + [99_999.99, 100_000.0, 200_000.0, 2_000_000.0, NAN, None],
    "is_active": [True, True, True, False, None],
    "join_date": [date(2024, 2, 29)] * 3
    + [
        date(1969, 12, 31),
        date(2022, 12, 31),
        date(2023, 2, 1),
        date(2025, 6, 15),
        None,
    ],
    "last_login": [at(days=days) for days in (-20_500, -32, -31, -0.25, 3.5, 59, 400)]
    + [at(microseconds=-1), None],
    "rating": [
        Decimal(text) for text in ("0.99", "1.00", "3.33", "5.00", "99999999.99")
    ]
    + [None],
    "bonus": [-1.0, -0.0, 0.0, 1234.56, 50_000.0, 50_000.5, NAN, None],
    "projects_completed": [
        -(2**31),
        4,
        5,
        20,
        21,
        25,
        26,
        26,
        40,
        50,
        50,
        2**31 - 1,
        None,
    ],
    "satisfaction_score": [
        0.9,
        3.9,
        4.0,
        7.0,
        7.1,
        8.0,
        8.1,
        9.0,
        10.0,
        10.0,
        10.1,
        None,
    ],
}
ADDRESS_VALUES = {
    "street": ["1 Elm St", "", None],
    "city": ["New York", "new york", "Kathmandu", "", None],
    "zip_code": ["01234", "1234", "12345", "12345\n", "١٢٣٤٥", "", None],
}
DATE_STRINGS = [
    *(
        "2021-03-04",
        " 2021-03-04 ",
        "2020-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2021-02-30",
        "0000-01-01",
        "2021-3-4",
        "2021",
        "2021-03-04T00:00",
        "\t2021-03-04",
    ),
    *("2021-03-04\n", "04/03/2021", "", None),
]
OFFICES = [
    ("NYC", "New York", "West", -300),
    ("KTM", "Kathmandu", "East", 345),
    ("YYT", None, None, -210),
    ("TBD", "", "West", None),
    ("FAR", "Nowhere", "South", 840),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Return edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    employees = [
        _generate_employee(rng) for _ in range(500)
    ] + _generate_edge_case_employees(rng)
    office_columns = ("office_code", "office_city", "territory", "utc_offset_minutes")
    return {
        "employees": _add_duplicates(rng, employees),
        "employee_extract": _add_duplicates(rng, _generate_extract(rng, employees)),
        "employee_changes": _add_duplicates(
            rng, [_generate_change_event(rng, n) for n in range(250)]
        ),
        "login_events": _add_duplicates(
            rng, [_generate_login(rng, n) for n in range(700)]
        ),
        "mentor_links": _generate_links(rng),
        "journal_lines": _add_duplicates(rng, _generate_journal_lines(rng)),
        "offices": [
            dict(zip(office_columns, office, strict=True)) for office in OFFICES
        ],
    }


def _add_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_id(rng: Random) -> int | None:
    return SKEWED_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _sample_values(rng: Random, values_by_field: dict[str, list]) -> Record:
    return {name: rng.choice(options) for name, options in values_by_field.items()}


def _generate_employee(rng: Random) -> Record:
    metadata = _sample_values(
        rng, {"department": DEPARTMENTS, "level": LEVELS, "location": OFFICE_CODES}
    )
    edge_case_metadata = [
        None,
        {},
        {"Department": "Sales", "note": None},
        dict(reversed(metadata.items())),
    ]
    skills = rng.choices(SKILLS, k=rng.randint(0, 7))
    return {
        "id": _random_id(rng),
        **_sample_values(rng, RECORD_VALUES),
        "skills": rng.choice([skills] * 9 + [None]),
        "metadata": rng.choice([metadata] * 16 + edge_case_metadata),
        "address": rng.choice([_sample_values(rng, ADDRESS_VALUES)] * 9 + [None]),
    }


def _generate_edge_case_employees(rng: Random) -> list[Record]:
    def make_valid_employee(id: int, department: str, **overrides) -> Record:
        defaults = {"id": id, "name": "Di", "age": 33, "salary": 70_000.0}
        return {
            **_generate_employee(rng),
            **defaults,
            "metadata": {"department": department},
            **overrides,
        }

    base_employee = make_valid_employee(
        205, "Sales", metadata={"department": "Sales", "level": None}
    )
    return [
        make_valid_employee(
            200, "Alone", skills=LONG_SKILL_LIST, satisfaction_score=NAN
        ),
        make_valid_employee(201, "Unpaid", salary=0.0, skills=["Charity", "SQL"]),
        make_valid_employee(202, "Unpaid", salary=0.0, is_active=False),
        make_valid_employee(
            203, "Sales", satisfaction_score=NAN, projects_completed=30, is_active=True
        ),
        make_valid_employee(204, "Sales", is_active=True, last_login=None),
        base_employee,
        {**base_employee, "metadata": {"level": None, "department": "Sales"}},
        *[make_valid_employee(-(2**63), "Sales", projects_completed=2**31 - 1)] * 3,
    ]


def _generate_extract(rng: Random, employees: list[Record]) -> list[Record]:
    def to_extract_row(record: Record) -> Record:
        department = (record["metadata"] or {}).get("department")
        return {
            **record,
            "department": department,
            "join_date": rng.choice(DATE_STRINGS),
        }

    overrides = [{}] * 40 + [
        {"age": 44},
        {"salary": NAN},
        {"name": None, "is_active": None},
    ]
    sampled_rows = [
        {**record, **rng.choice(overrides)}
        for record in employees
        if rng.random() < 0.9
    ]
    unmatched_rows = [{**_generate_employee(rng), "id": id} for id in (900, 901, 901)]
    return [to_extract_row(record) for record in sampled_rows + unmatched_rows]


def _generate_change_event(rng: Random, change_id: int) -> Record:
    change_type = rng.choice(
        ["upsert"] * 14 + ["delete"] * 3 + ["UPSERT", "merge", None]
    )
    return {
        **({} if change_type == "delete" else _generate_employee(rng)),
        "id": rng.choice([_random_id(rng)] * 4 + [rng.randint(300, 310)]),
        "change_id": change_id,
        "changed_at": at(hours=6 * rng.randint(0, 12)),
        "change_type": change_type,
    }


def _generate_login(rng: Random, login_id: int) -> Record:
    event_time = at(
        minutes=30 * rng.randint(-24, 170), microseconds=rng.choice([0, 0, 1, -1])
    )
    delay = timedelta(hours=rng.choice([-1, 0, 0, 1, 1.001, 140]))
    return {
        "login_id": login_id,
        "employee_id": rng.choice([_random_id(rng)] * 8 + [202, rng.randint(300, 320)]),
        "login_at": rng.choice(
            [event_time] * 30 + [None, at(days=59), at(days=-20_500.3)]
        ),
        "received_at": event_time + delay,
        "office_code": rng.choice(OFFICE_CODES),
    }


def _generate_links(rng: Random) -> list[Record]:
    dates = [
        date(2020, 1, 1),
        date(2021, 1, 1),
        date(2022, 6, 30),
        date(2023, 1, 1),
        None,
    ]
    random_links = [
        (
            rng.choice(IDS),
            _random_id(rng),
            rng.choice(dates),
            rng.choice([*dates, None, None]),
        )
        for _ in range(120)
    ]
    chain = [(mentee, mentee + 1) for mentee in range(1000, 1070)]
    cycle_with_tail = [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2003, 2000),
        (2004, 2003),
    ]
    edge_cases = [(3000, 3000), (3001, 3002), (3001, 3002), (3003, None)]
    links = random_links + [
        (*pair, dates[0], None) for pair in chain + cycle_with_tail + edge_cases
    ]
    columns = ("link_id", "mentee_id", "mentor_id", "started_on", "ended_on")
    return [dict(zip(columns, (n, *link), strict=True)) for n, link in enumerate(links)]


def _generate_journal_lines(rng: Random) -> list[Record]:
    return [
        {
            "run_id": run_id,
            "line_no": line_no,
            "feed": ["payroll", "payroll", "Payroll", None][run_id % 4],
            "line_text": _generate_line_text(rng, entry),
        }
        for run_id in range(120)
        for line_no, entry in enumerate(_generate_journal_entries(rng), start=1)
        if rng.random() < 0.97
    ]


def _generate_journal_entries(rng: Random) -> list[Record]:
    def maybe_corrupt(value: int):
        return rng.choice(
            [value] * 70 + [0, float(value), str(value), True, None, 2**63 - 1]
        )

    removed_count = rng.choice([0, 1, 2, 2, 4, 30])
    counts = {
        "original_count": 100,
        "cleaned_count": 100 - removed_count,
        "removed_count": removed_count,
    }
    steps = [
        ("read_input_data", {"records": maybe_corrupt(100)}),
        (
            "data_quality_checks",
            {name: maybe_corrupt(value) for name, value in counts.items()},
        ),
        (
            "complex_transformations",
            {"records_flattened": maybe_corrupt(100 - removed_count)},
        ),
        (
            "read_input_data",
            rng.choice([{"records": 2**63}, {"Records": 5}, [5], "none", None]),
        ),
        ("save_outputs", {"error": rng.choice(['a "b"\n\\ é\U0001f600', "", 5, None])}),
    ]
    timestamps = [
        "2025-03-01T02:40:08",
        "2025-03-01T02:40:08.5",
        "2025-03-02T23:59:59.999999",
    ]
    return [
        {
            "timestamp": rng.choice(timestamps),
            "operation": operation,
            "status": rng.choice(["success"] * 16 + ["failed", "Success"]),
            "details": details,
        }
        for operation, details in steps
    ]


def _generate_line_text(rng: Random, entry: Record) -> str | None:
    text = json.dumps(entry, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.8:
        return text
    invalid_timestamps = [
        "2025-02-30T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01 02:40:08",
        20250301,
    ]
    invalid_timestamps += [
        "2025-03-01T02:40:08Z",
        "2025-03-01T02:40:08.1234567",
        "2025-03-01T23:59:60",
    ]
    overrides = [{"timestamp": timestamp} for timestamp in invalid_timestamps] + [
        {"more": [1]}
    ]
    overrides += [
        {"status": None},
        {"status": True},
        {"operation": 5},
        {"operation": {}},
    ]
    return rng.choice(
        [
            *(
                None,
                "",
                " ",
                "null",
                "5",
                "{}",
                text[:-1],
                text[:40],
                f"[{text}]",
                f" {text}\t",
            ),
            *(
                f"{text} x",
                f"{text}{text}",
                f"{text},{text}",
                f"{text}]",
                text.replace('"', "'"),
            ),
            text.replace("status", "Status"),
            json.dumps(text),
            *(json.dumps({**entry, **override}) for override in overrides),
        ]
    )
