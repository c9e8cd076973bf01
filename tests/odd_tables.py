"""Small synthetic input tables for the tests, far dirtier than production data.

Values are sampled from short lists of edge cases, so ties, duplicates, nulls and near matches are common.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterdock.sources.datasets import SCHEMAS, get_table_path
from tests.handmade import HEADERS, workbook

CLIENTS = ["A", "A", "A", "B", "B", "a", "A ", "", "é/=%", "\U0001f600", "Ａ", None]
CODES = [*(f"E{number}" for number in range(9)), "e1", " E1", "", "0007", None]
NAMES = [
    "Ann",
    "ann",
    "Zoë",
    "Zoë",
    " Bo\xa0",
    'a,"b"\\',
    "x\ny",
    "x\r\ny\r",
    "#1",
    "n" * 4100,
    "",
    None,
]
CNICS = [
    *(f"12345678901{number:02d}" for number in range(0, 40, 3)),
    *(
        "12345-6789010-0",
        " 1234567890103",
        "123456789010",
        "12345678901000",
        "1234567890013",
        "2134567890100",
    ),
    *(
        "0000000000000",
        "1234567890100\n",
        "１２３４５６７８９０１００",
        "-",
        "N/A",
        "",
        None,
    ),
]
PASSPORTS = ["P12", "P-12", "P 13", "p12", "P11", "1234567890100", "NA", *[None] * 25]
EMAILS = [
    "a@b.c",
    "a@b",
    "@b.c",
    "a@.c",
    "a@..c",
    "a@b.",
    "a b@c.d",
    "a@b@c.d",
    "a@b.c\n",
    "é@b\xa0.c",
    "nan",
    None,
]
VALID_DATES = [
    *(
        "2020-03-05",
        " 2020-3-5 1:2:3 ",
        "2020/3/5",
        "03/04/2020",
        "4-3-2020",
        "5/5/2020",
        "13/04/2020",
        "29-2-2020",
    ),
    *(
        "5-mAR-2020",
        "september 30, 1999",
        "May 5, 2020",
        "20200305",
        "0001-01-01",
        "9999-12-31",
        "NULL",
        "",
        None,
    ),
]
INVALID_DATES = [
    *(
        "2023-02-30",
        "45292",
        "2020-03-05\n",
        "2020-03-05 24:00:00",
        "0000-01-01",
        "20-03-05",
        "2020-003-05",
        " ",
    ),
    *(
        "3/4-2020",
        "2/30/2020",
        "5-Sept-2020",
        "２０２０-03-05",
        "\t2020-03-05",
        "2020-03-05T10:11:12",
        "04/13/2020",
    ),
]
CELLS_BY_KIND = {
    "whole": [
        ("number", text)
        for text in ("1", "-7", "9223372036854775807", "-9223372036854775808")
    ],
    "huge": [
        ("number", text)
        for text in ("9223372036854775808", "9" * 38, "1" + "0" * 38, "2")
    ],
    "fraction": [
        ("number", t)
        for t in ("1.00005", "-1.00005", "0.00004", "99999999999999.99995", "3", "2.5")
    ],
    "date": [("date", "2024-02-29 23:59:59"), ("date", "2024-03-10 02:30:00")],
    "other": [
        *(
            ("text", "007"),
            ("text", " "),
            ("text", "\U0001f600" * 4000),
            ("text", "x" * 4001),
            ("boolean", "TRUE"),
        ),
        *(
            ("number", "1e5"),
            ("number", "1\n"),
            ("date", "2023-02-29 00:00:00"),
            ("date", "2024-01-01"),
        ),
        *((None, "5"), ("money", "5")),
    ],
}
BLANK_CELLS = [
    None,
    ("error", "#REF!"),
    ("text", "n/a"),
    ("number", None),
    ("number", "NaN"),
]
HEADER_SETS = [
    [*HEADERS, "dob", " Date_Of_Birth\xa0", "　ins_end_date", "Größe"],
    ["EMP_CODE", "policy_no", "PAID_AT", "Amount\n", "rate (%)", "REF. NO"],
    ["a.b", "`x`", "ROW_NO", "sheet_id", None, " ", "UNNAMED: 4"],
]
PREMIUM_KINDS = dict(
    zip(HEADER_SETS[1][1:], ["whole", "date", "fraction", "fraction", "huge"])
)


def _generate_person(rng, client):
    return {
        "client_code": client if rng.random() < 0.9 else rng.choice(CLIENTS),
        "emp_code": rng.choice(CODES),
        "emp_name": rng.choice(NAMES) if rng.random() < 0.5 else "Ann",
        "cnic": rng.choice(CNICS),
        "passport_no": rng.choice(PASSPORTS),
        "gender": rng.choice(["M", "Female", "f", "M ", None]),
        "mobile_no": rng.choice(["00123456789", "0123456789", "00123456789\n", None]),
        "email": rng.choice(EMAILS),
    }


def _generate_dates(rng):
    def random_date():
        return rng.choice(
            [
                None,
                *(
                    date(2023, 1, 1) + timedelta(days)
                    for days in (0, 1, 31, 58, 59, 90, 200, 365)
                ),
            ]
        )

    return {
        "dob": rng.choice(
            [
                None,
                date(1950, 1, 1),
                date(1950, 1, 1),
                date(2000, 2, 29),
                date(2001, 2, 5),
            ]
        ),
        "join_date": rng.choice([None, date(2022, 12, 31), date(2023, 1, 1)]),
        "ins_start_date": random_date(),
        "ins_end_date": max(
            random_date(), random_date(), key=lambda value: value or date.min
        ),
    }


def _generate_row_numbers(rng, max_rows):
    return rng.sample([*range(2, 14), 1500, 70_000, 2**40], rng.randint(1, max_rows))


def _generate_staging_rows(rng, upload_ids):
    rows, uploads = [], []
    for upload_id in upload_ids:
        client = rng.choice(CLIENTS)
        people = [
            _generate_person(rng, client) | _generate_dates(rng) | {"row_no": row_no}
            for row_no in _generate_row_numbers(rng, 9)
        ]
        if uploads and rng.random() < 0.3:
            people = rng.choice(uploads)[rng.choice([0, 0, 1]) :] or people
        uploads.append(people)
        rows += [
            person | {"upload_id": upload_id, "file_name": rng.choice("xy")}
            for person in people
        ]
    return rows


def _generate_raw_rows(rng, file_ids):
    rows, files = [], []
    for file_id in file_ids:
        client, date_strings = rng.choice(CLIENTS + ["N/A"]), VALID_DATES + rng.choice(
            [[], [], INVALID_DATES]
        )
        date_columns = (
            "date_of_birth",
            "join_date",
            "insurance_start_date",
            "insurance_end_date",
        )
        people = [
            _generate_person(rng, client)
            | {name: rng.choice(date_strings) for name in date_columns}
            | {"row_no": row_no}
            for row_no in _generate_row_numbers(rng, 15)
        ]
        if files and rng.random() < 0.4:
            people = rng.choice(files)[rng.choice([0, 1, 2]) :]
        files.append(people)
        rows += [person | {"file_id": file_id} for person in people]
    return rows


def _generate_sheets(rng):
    sheet_headers = []
    rows = [{"sheet_id": -1, "row_no": 2, "cells": [("text", "unlisted")]}]
    for sheet_id in range(90):
        sheet_index = sheet_id % 3
        headers = [
            header
            for header in HEADER_SETS[(0, 2, 1)[sheet_index]]
            if rng.random() < 0.9
        ]
        headers = rng.choice(
            [headers] * 6
            + [rng.sample(headers, len(headers)), [], [*headers, "emp_code "]]
        )
        name = rng.choice(
            ["EMPLOYEES"] * (12 if sheet_index == 0 else 1)
            + ["employees ", "Maße", "MASSE", ""]
        )
        sheet_keys = {
            "sheet_id": sheet_id,
            "file_id": -(sheet_id // 3),
            "sheet_index": sheet_index,
        }
        sheet_headers.append({**sheet_keys, "sheet_name": name, "headers": headers})
        kinds = [
            PREMIUM_KINDS.get(header) or rng.choice(list(CELLS_BY_KIND))
            for header in [*headers, "beyond"]
        ]
        for row_no in range(2, rng.randint(2, 5)):
            pools = [
                rng.choice(
                    [CELLS_BY_KIND[kind]] * 8
                    + [BLANK_CELLS] * 3
                    + [CELLS_BY_KIND["whole"]]
                )
                for kind in kinds
            ]
            cells = [rng.choice(pool) for pool in pools][
                : rng.choice([0, 3, 99, 99, 99])
            ]
            rows.append({"sheet_id": sheet_id, "row_no": row_no, "cells": cells})
    return sheet_headers, rows


def _generate_workbooks(rng):
    def generate_sheet(headers, pools):
        column_indices = [
            i
            for i in rng.sample(range(len(headers)), len(headers))
            if rng.random() < 0.96
        ]
        column_indices = rng.choice(
            [column_indices] * 12 + [[], column_indices + column_indices[:1]]
        )
        data = [
            [rng.choice(pools[i]) for i in column_indices]
            + [rng.choice([None, "beyond"])]
            for _ in range(4)
        ]
        return [
            [headers[i] for i in column_indices],
            *rng.choice([data] * 6 + [[], [data[0], [], data[1], ["NA"]]]),
        ]

    def generate_content():
        dates = [
            date(2020, 1, 1),
            *VALID_DATES,
            *rng.choice([[]] * 5 + [[45292, *INVALID_DATES]]),
        ]
        pools = [
            ["A"] * 6 + ["B", None],
            CODES,
            ["Ann", True, None],
            [1234567890100, *CNICS],
            dates,
            dates,
        ]
        employees = generate_sheet([*HEADERS, " dob", "Join_Date"], pools)
        amounts = [1, 2.00005, None, *rng.choice([[]] * 5 + [["text", 10**14]])]
        note_headers = ["File_Id", 'a"b.`c`', rng.choice([2025] * 9 + ["new"])]
        notes = generate_sheet(note_headers, [amounts, [10**37, 5], [date(2020, 1, 1)]])
        return workbook(
            {
                rng.choice(["EMPLOYEES"] * 9 + ["Employees"]): employees,
                "Blank": [],
                "Notes": notes,
            }
        )

    contents = [generate_content() for _ in range(24)]
    contents += [
        contents[0],
        contents[0],
        contents[1][:-30],
        b"",
        b"",
        b"CLIENT_CODE,EMP_CODE",
    ]
    return [
        {
            "file_id": 7 * index - 20,
            "file_name": "staff.xlsx",
            "received_at": _generate_timestamp(rng, 2),
            "content": content,
        }
        for index, content in enumerate(rng.sample(contents, len(contents)))
    ]


def _generate_timestamp(rng, num_choices=8):
    seconds = [0, 0.5, 1799.75, 3600, 3600.5, 7200, 86_400 * 30, 86_400 * 900][
        :num_choices
    ]
    return datetime(2022, 3, 13, 1, 30) + timedelta(seconds=rng.choice(seconds))


def _generate_log_entries(rng, upload_ids, size, **columns):
    def generate_entry():
        logged_at = (
            _generate_timestamp(rng, rng.choice([6, 6, 8]))
            if rng.random() < 0.9
            else None
        )
        base_fields = {"upload_id": rng.choice(upload_ids), "logged_at": logged_at}
        return base_fields | {
            name: rng.choice(choices) for name, choices in columns.items()
        }

    entries = [generate_entry() for _ in range(size)]
    return entries + rng.sample(entries, size // 5)


def write_edge_case_tables(folder, seed):
    """Write every input table to ``folder``, with its rows shuffled."""
    rng = random.Random(seed)
    upload_ids = [*range(-1, 25), *range(4090, 4100), 9000, 9001, 2**40]
    logged_upload_ids = [*upload_ids[3:], 77]
    sheet_headers, sheet_rows = _generate_sheets(rng)
    raw_rows = _generate_raw_rows(rng, range(2, 40))
    member_keys = {
        (rng.choice(CLIENTS[:-1]), rng.choice(CODES[:-1])) for _ in range(30)
    }
    tables = {
        "upload_files": _generate_workbooks(rng),
        "import_files": _generate_workbooks(rng),
        "sheet_heads": sheet_headers,
        "sheet_rows": sheet_rows,
        "employee_files": [
            {
                "file_id": n,
                "file_name": "f.xlsx",
                "received_at": _generate_timestamp(rng),
            }
            for n in range(37)
        ],
        "employee_rows": raw_rows,
        "match_reviews": [
            {"pair_id": pair_id, "same_person": rng.choice([True, False, None])}
            | {
                f"{side}_{key}": rng.choice(raw_rows)[key]
                for side in ("left", "right")
                for key in ("file_id", "row_no")
            }
            for pair_id in range(80)
        ],
        "staging_rows": _generate_staging_rows(rng, upload_ids),
        "audit_history": _generate_log_entries(
            rng,
            logged_upload_ids,
            200,
            status=["STARTED", "STARTED", "DONE", "FAILED", "done", None],
            client_code=["A", None],
        ),
        "error_history": _generate_log_entries(
            rng,
            logged_upload_ids,
            150,
            row_no=[2, 3, 99, None],
            error_code=["X", "x", "", None],
            message=NAMES,
        ),
        "insured_members": [
            _generate_person(rng, client)
            | _generate_dates(rng)
            | {
                "client_code": client,
                "emp_code": code,
                "upload_id": rng.choice([None, *upload_ids]),
            }
            for client, code in sorted(member_keys)
        ],
    }
    for name, rows in tables.items():
        shuffled = pa.Table.from_pylist(
            rng.sample(rows, len(rows)), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(shuffled, get_table_path(folder, name))
