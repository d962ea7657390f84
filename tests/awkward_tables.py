"""Small source tables covering edge cases. All data is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import ArrayType

from tests.support import write_parquet
from ticketloom.schemas import (
    DATE,
    DOUBLE,
    INCIDENT_COLUMNS,
    INCIDENT_FEED,
    LONG,
    RAW_INCIDENTS,
    TEXT,
    TIME,
    schema,
)

_VIEW_LIST_COLUMNS = (
    "cohort_months",
    "priorities",
    "states",
    "categories",
    "locations",
)
SCHEMAS = {
    "incidents_raw": RAW_INCIDENTS,
    "incident_feed": INCIDENT_FEED,
    "export_lines": schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "user_roster": schema(user_id=TEXT, onboarded_on=DATE, department=TEXT),
    "sla_targets": schema(priority=TEXT, valid_from=DATE, target_hrs=DOUBLE),
    "saved_views": schema(
        view_id=LONG,
        **dict.fromkeys(_VIEW_LIST_COLUMNS, ArrayType(TEXT)),
        from_month=TEXT,
        to_month=TEXT,
    ),
    "erasure_requests": schema(request_id=LONG, requested_on=DATE, user_id=TEXT),
    "orders": schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIME),
}

MISSING_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "N/A",
    "n/a",
    "NA",
    "na",
    "None",
    "TBD",
    "Null",
    "\t",
]
PADDING_TEMPLATES = [" {}", "{} ", "\t{}", "{}\xa0", "\u2003{}\u3000", "{}\n"]
DATE_FORMATS = [
    *["%Y-%m-%d %H:%M:%S"] * 6,
    "%d/%m/%Y %H:%M",
    "%m/%d/%Y %H:%M",
    "%m-%d-%Y",
    "%Y/%m/%d %H:%M",
    "%Y-%m-%d",
    "%d/%m/%Y",
    "%d-%m-%Y %H:%M",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M",
    "%-d/%-m/%Y \t%-H:%-M",
    "%Y-%-m-%-d",
]
EDGE_CASE_DATES = [
    "2025-02-29",
    "2024-02-29 23:59:59",
    "31/04/2025",
    "0000-00-00 00:00:00",
    "2025-13-41",
    "2025-03-09 02:30:00",
    "1969-12-31 23:59:59",
    "1500-03-01",
    "2025-01-01 10:00:0Z",
    "abcd/é😀/gh ij:kl",
    "last week",
]
COLUMN_CHOICES = {
    "cohort_month": [
        *(f"2024-{month:02d}" for month in range(1, 14)),
        "0000-00",
        "#é,😀",
    ],
    "priority": [
        "P1",
        "critical",
        "2 - HIGH",
        "p3",
        "Low",
        "4 - Low",
        "Moderate",
        "P4",
        "MEDIUM",
    ],
    "state": [
        "Resolved",
        "closed",
        "CLOSED",
        "New",
        "in progress",
        "On Hold",
        "Cancelled",
        "open",
    ],
    "category": [
        *["Network"] * 40,
        *["Télétravail"] * 30,
        "NETWORK",
        "Netwrok",
        "teletravail",
    ],
    "assignment_group": [
        *["Apps Desk"] * 60,
        "apps desk",
        "Aps Dsk",
        "Apps Desk!!!",
        "Crew",
    ],
    "location": [
        *["Campus"] * 9,
        'The "Yard", 2',
        "Мирвельск",
        "note\r\nmore\rend",
        "a\\b",
        "ß",
    ],
    "resolution_hrs": [
        "7.5",
        "0.25",
        "12h",
        "9,5",
        "~4.0",
        "-2.05",
        "1.5E+01",
        ".5",
        "3.",
        "1e",
    ],
    "sla_breached": ["Yes", "YES", "no", "No", "Y"],
    "reopen_count": ["0", "0", "1", "1.0", "2x", "never", "-1", "99999999999999999999"],
}
EDGE_CASE_PERIODS = [
    "3.7",
    "3 mo",
    "M3",
    "-1",
    "-0.5",
    "+6",
    "6e0",
    "64",
    "9223372036854775807",
    "1e30",
]


def _generate_ticket(rng: random.Random, n_ids: int) -> dict:
    """Generate a ticket with data skew: a third fall in one week and a third belong to one user."""
    minutes = (
        rng.randrange(7 * 24 * 6) * 10
        if rng.random() < 0.33
        else rng.randrange(-600_000, 0)
    )
    opened_at = datetime(2025, 3, 5) + timedelta(minutes=minutes)
    resolved_at = opened_at + timedelta(seconds=18 * rng.randrange(-500, 20_000))
    row = {name: rng.choice(values) for name, values in COLUMN_CHOICES.items()} | {
        "incident_id": "hot" if rng.random() < 0.1 else f"i{rng.randrange(n_ids)}",
        "number": f"T{rng.randrange(n_ids * 2)}",
        "user_id": "monitor" if rng.random() < 0.33 else f"u{rng.randrange(60)}",
        "months_since_onboard": rng.choice(
            EDGE_CASE_PERIODS + [str(n) for n in range(14)] * 3
        ),
        "opened_at": opened_at.strftime(rng.choice(DATE_FORMATS)),
        "resolved_at": resolved_at.strftime(rng.choice(DATE_FORMATS)),
    }
    for name in INCIDENT_COLUMNS:
        random_value = rng.random()
        if random_value < 0.05:
            row[name] = rng.choice(MISSING_VALUES)
        elif random_value < 0.09:
            row[name] = rng.choice(PADDING_TEMPLATES).format(row[name])
        elif random_value < 0.13 and name.endswith("_at"):
            row[name] = rng.choice(EDGE_CASE_DATES)
    return row


def _generate_feed(rng: random.Random) -> list[dict]:
    feed = []
    for index in range(900):
        hours = index // 5 - rng.choice([0, 0, 24, 25, 90])
        days = index // 150 + rng.choice([0, 0, 0, 40])
        updated_at = datetime(2025, 3, 8) + timedelta(hours=hours)
        message = _generate_ticket(rng, 400) | {
            "feed_seq": index * 7 - 100,
            "batch_date": date(2025, 3, 8) + timedelta(days=days),
            "updated_at": None if rng.random() < 0.05 else updated_at,
        }
        feed += [message] * rng.choice([1, 1, 1, 2])
    return feed


def _format_csv_line(values: list[str | None], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    fields = [(value or "").replace("\n", " ") for value in values]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_export_lines(rng: random.Random) -> list[dict]:
    base_cols = list(INCIDENT_COLUMNS)
    extended_cols = [
        "Summary",
        "",
        *base_cols,
        "summary",
        "a.b`c",
        ' "x", y',
        "summary",
    ]
    extended_cols += ["State", "incident_month"]
    files = {
        "1 extra.csv._COPYING_": (extended_cols, _format_csv_line(extended_cols)),
        "deep/" * 70 + "name.csv": (base_cols, _format_csv_line(base_cols)),
        "a plain+100%.csv": (base_cols, _format_csv_line(base_cols)),
        "B=bom.csv": (base_cols, "\ufeff" + _format_csv_line(base_cols, csv.QUOTE_ALL)),
        "_desk/reordered.csv": (
            ["summary", *base_cols[::-1]],
            _format_csv_line(["summary", *base_cols[::-1]]),
        ),
        "007": (base_cols, _format_csv_line(base_cols)),
        "zürich 😀.csv": (base_cols, _format_csv_line(base_cols)),
        "": (base_cols, _format_csv_line(base_cols)),
        "lacks_column.csv": (base_cols[1:], _format_csv_line(base_cols[1:])),
        "column_twice.csv": (
            [*base_cols, "state"],
            _format_csv_line([*base_cols, "state"]),
        ),
        "no_header.csv": (base_cols, None),
    }
    lines = [
        {
            "file_name": "only_header.csv",
            "line_no": 1,
            "line_text": _format_csv_line(base_cols),
        }
    ]
    corruption_templates = [
        *["{}"] * 20,
        "",
        "  ",
        "\t",
        "{},",
        '"{}',
        'x"{}',
        "{:.40}",
        "{}\r",
    ]
    for name, (columns, header) in files.items():
        records = [_generate_ticket(rng, 300) for _ in range(70)]
        extra_values = [*COLUMN_CHOICES["location"][-6:], " padded\xa0", "TBD", ""]
        rows = (
            [record.get(name, rng.choice(extra_values)) for name in columns]
            for record in records
        )
        data_lines = [
            rng.choice(corruption_templates).format(_format_csv_line(values))
            for values in rows
        ]
        lines += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate([header, *data_lines], start=1)
            if text is not None
        ]
    return lines


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    dates = [None, *(date(2024, 1, 31) + timedelta(days=45 * n) for n in range(12))]
    timestamps = [
        None,
        *(datetime(1969, 6, 30, 23) + timedelta(days=20 * n) for n in range(40)),
    ]
    tables = {
        "incidents_raw": [
            _generate_ticket(rng, 2500) | {"ingest_seq": n * 3 - 50}
            for n in range(1500)
        ],
        "incident_feed": _generate_feed(rng),
        "export_lines": _generate_export_lines(rng),
        "user_roster": [
            {
                "user_id": f"u{n}",
                "onboarded_on": rng.choice(dates),
                "department": department,
            }
            for n in range(5, 70)
            for department in [rng.choice([None, "Sales", "Legal"])]
        ],
        "sla_targets": [
            {
                "priority": "1 - Critical",
                "valid_from": date(2024, 6, 1),
                "target_hrs": 50.0,
            },
            {
                "priority": "1 - Critical",
                "valid_from": date(2025, 3, 7),
                "target_hrs": 4.5,
            },
            {"priority": "4 - Low", "valid_from": date(2024, 1, 1), "target_hrs": 72.0},
            {"priority": "Unknown", "valid_from": date(2025, 1, 1), "target_hrs": 0.0},
        ],
        "saved_views": [
            {"view_id": 1},
            {
                "view_id": 2,
                "priorities": ["4 - Low", "4 - Low", None, "P1"],
                "states": [],
            },
            {"view_id": 3, "categories": ["Network", None], "from_month": "2025-01"},
            {"view_id": 4, "states": [None]},
            {"view_id": 5, "from_month": "2025-03", "to_month": "2024-03"},
            {
                "view_id": 6,
                "cohort_months": ["0000-00"],
                "locations": ["ß"],
                "to_month": "2025",
            },
        ],
        "erasure_requests": [
            {
                "request_id": 5 * n,
                "requested_on": date(2025, 6, 9 - n % 4),
                "user_id": user,
            }
            for n, user in enumerate(
                ["u1", "u1", " u2\t", "U3", "monitor", "u1", "x", *MISSING_VALUES]
            )
        ],
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": rng.choice([None, *range(30)]),
                "o_orderdate": timestamp,
            }
            for n, timestamp in enumerate(rng.choices(timestamps, k=200))
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all source tables to `output_dir`; any missing from `tables` are written empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", tables.get(name, []), table_schema
        )
    return output_dir
