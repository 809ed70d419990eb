"""A small snapshot of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from small pools, so ties, duplicates and nulls are common. Keys are skewed:
one customer, one user and one session each account for about a third of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from orelake.entities import EVENTS, FUNNEL_STEPS, GUEST_CUSTOMER, GUEST_USER, ORDERS
from orelake.sources.dataset import TABLE_COLUMNS
from tests.building import create_arrow_table, july_datetime

CUSTOMERS = (
    [GUEST_CUSTOMER] * 7 + [f"C{n}" for n in range(10)] + ["c1", "C1 ", "", "L" * 51]
)
USERS = [GUEST_USER] * 7 + [f"U{n}" for n in range(11)] + ["u1", "U1 ", ""]
SESSIONS = ["kiosk"] * 15 + [f"S{n}" for n in range(25)] + [" S1", "s1", "", "  ", None]
PRODUCTS = [
    "Lamp",
    "Mug",
    "Pen",
    "Cup",
    "Rug",
    "Fan",
    "Café",
    "Café",
    'A "B", C',
    "",
    None,
]
STATUSES = ["COMPLETED"] * 6 + [
    "RETURNED",
    "CANCELLED",
    "completed",
    "COMPLETED ",
    "",
    None,
]
TYPES = [*FUNNEL_STEPS] * 4 + ["bounce", "Purchase", "a/b=c%d e", "ü" * 150, "", None]
URLS = [
    *[
        "/",
        "/cart",
        "/p/lamp",
        "/p/mug#top",
        "/P/MUG",
        "/p/lamp?x=1#y",
        "?only",
        "",
        None,
    ],
    *[
        "/?utm_campaign=spring",
        "/p/mug?a=b&utm_campaign=sale#x",
        "/?utm_campaign=&utm_campaign=z",
    ],
]
DAYS = [
    *[date(2024, 2, 26), date(2024, 2, 29), date(2024, 3, 4), date(2024, 4, 30)],
    *[date(2024, 6, 23), date(2024, 6, 30), date(1970, 1, 1), date(2042, 1, 1)],
]
AMOUNTS = ["10.00", "4.25", "4.26", "0.01", "999.99"]
AREAS = ["far isles", "far isles", "Far Isles", None]
LOAD_TIMES = [
    july_datetime(2),
    july_datetime(3),
    july_datetime(15, 12),
    july_datetime(16),
    july_datetime(29),
    datetime(2024, 8, 20),
]

_RAW_DAYS = [*map(str, DAYS[1:6])] * 2 + [
    " 2024-07-01 ",
    "2024-02-30",
    "1.7.2024",
    "",
    None,
]
_RAW_DAYS += [" 2024/06/23", "2024/02/30"]
_RAW_AMOUNTS = AMOUNTS * 3 + [
    " 4.255",
    "+1e2",
    ".5",
    "0.004",
    "-3",
    "NaN",
    "1,5",
    "1e17",
    None,
]
_RAW_TIMES = [
    "2024-06-31T10:00:00Z",
    "2024-06-30T24:00:00",
    "2024-06-30",
    "soon",
    " ",
    None,
]
_RAW_TIMES += ["1719705600123 ", "171970560012"]
_TIME_SUFFIXES = ["Z", "Z", "Z", "", ".5Z", "+02:00", "-00:30"]
_HEADER = ",".join(ORDERS.fields)


def generate_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    pick = rng.choice

    def make_timestamp() -> datetime:
        common_days = [
            datetime(2024, 6, 23),
            datetime(2024, 6, 29),
            datetime(2024, 6, 30),
        ]
        day = pick(common_days * 5 + [july_datetime(15)])
        day = pick([day] * 30 + [datetime(1970, 1, 1), datetime(2042, 1, 1)])
        return day + timedelta(
            minutes=pick([0, 1, 15, 30, 31, 60, 61, 600, 1425, 1439])
        )

    def make_raw_id(prefix: str, cardinality: int) -> str | None:
        clean_id = f"{prefix}{rng.randrange(cardinality)}"
        return pick(
            [clean_id] * 12
            + [f" {clean_id} ", clean_id.lower(), f"{clean_id}\t", "  ", "null", None]
        )

    def make_raw_order() -> tuple:
        customer = pick([*CUSTOMERS, None])
        values = map(pick, (_RAW_DAYS, PRODUCTS, _RAW_AMOUNTS, STATUSES))
        return make_raw_id("O", 60), customer, *values

    def make_raw_event() -> tuple:
        timestamp = pick(
            [make_timestamp().isoformat(pick("T ")) + pick(_TIME_SUFFIXES)] * 40
            + _RAW_TIMES
        )
        url = pick([*URLS, "/p/ lamp "])
        return (
            make_raw_id("E", 300),
            pick([*USERS, None]),
            pick(TYPES),
            url,
            timestamp,
            pick(SESSIONS),
        )

    def make_bronze_rows(make_row, count: int) -> list[tuple]:
        rows = [
            (*make_row(), pick(LOAD_TIMES), pick(["a", "b", "é"])) for _ in range(count)
        ]
        redelivered_rows = [
            (*row[:6], july_datetime(29), "copy")
            for row in rows
            if row[6:] == (LOAD_TIMES[0], "a")
        ]
        return [*rows, *[row for row in rows[:30] if row[7] != "a"], *redelivered_rows]

    def make_stored_order(index: int) -> tuple:
        values = (
            pick(CUSTOMERS),
            pick(DAYS),
            pick(PRODUCTS),
            Decimal(pick(AMOUNTS)),
            pick(STATUSES),
        )
        return (
            f"O{index}",
            *values,
            pick([july_datetime(1), july_datetime(15, 12), july_datetime(30)]),
        )

    def make_stored_event(index: int) -> tuple:
        values = pick(USERS), pick(TYPES), pick(URLS), make_timestamp(), pick(SESSIONS)
        return f"E{index}", *values, july_datetime(1)

    def make_run_log_row(log_id: int) -> tuple:
        job_name = pick(["shop"] * 3 + ["Shop"])
        step = job_name, pick(["bronze", "silver", "gold"]), pick(["orders", "events"])
        start = july_datetime(rng.randint(2, 20), pick([1, 2]))
        end = pick(
            [
                start + timedelta(seconds=90.5),
                start + timedelta(hours=1),
                july_datetime(1),
                None,
            ]
        )
        status = pick(["SUCCESS"] * 4 + ["FAILED", " success", "failed ", "", None])
        rows_processed = pick([0, 40, 100, 100, 201, None])
        return log_id, *step, start, end, status, rows_processed, pick(["x", None]), end

    segments = cycle(["business", " Business ", "consumer", "", None])
    paths = cycle(["/p/lamp", "/p/mug", "/p/mug", "", None])
    categories = cycle(["home", "home", "Home", "", None])
    return {
        "bronze_orders": make_bronze_rows(make_raw_order, 200),
        "bronze_events": make_bronze_rows(make_raw_event, 500),
        "stored_orders": [make_stored_order(index) for index in range(30, 180)],
        "stored_events": [make_stored_event(index) for index in range(200, 600)],
        "customer_lookup": [
            (
                customer_id,
                pick([*USERS, None]),
                next(segments),
                pick(AREAS),
                pick([*DAYS, None]),
            )
            for customer_id in [
                GUEST_CUSTOMER,
                *CUSTOMERS[7:15],
                " c8",
                "c8",
                "never ordered",
            ]
        ],
        "product_catalog": [
            (name, next(categories), next(paths), Decimal("1.50"))
            for name in [*PRODUCTS[:7], "", "Unsold"]
        ],
        "run_log": [make_run_log_row(log_id) for log_id in range(400)],
        "source_registry": _build_registry_rows(),
        "landing_files": _build_landing_file_rows(make_raw_order, make_raw_event),
        "events": [(1.5,), (float("nan"),), (None,), (float("inf"),)],
        "lineitem": [(1, 1), (1, 1), (1, None), (1, None), (2, 1)],
    }


def write(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(TABLE_COLUMNS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def _build_registry_rows() -> list[tuple]:
    order_fields = list(ORDERS.fields)
    event_fields = list(EVENTS.fields)
    return [
        ("orders", "orders", "csv", None, "order_id", order_fields, True),
        ("../pipes", "orders", "csv", "|", "coupon", [*order_fields, None], True),
        ("old", "orders", "csv", "", "order_id", order_fields, False),
        ("app_events", "events", "jsonl", None, "event_id", event_fields, True),
        ("events", "events", "json", None, "event_id", event_fields, True),
        ("silent", "events", "json", None, "event_id", event_fields, True),
        ("spreadsheets", "orders", "xlsx", None, "order_id", order_fields, True),
    ]


def _build_landing_file_rows(make_raw_order, make_raw_event) -> list[tuple]:
    def make_csv_line() -> str:
        return ",".join(
            '"' + (value or "").replace('"', '""') + '"' for value in make_raw_order()
        )

    def make_event_record(**overrides) -> dict:
        return {**dict(zip(EVENTS.fields, make_raw_event())), **overrides}

    contents_by_folder = {
        "orders": [
            "\n".join([_HEADER, *[make_csv_line() for _ in range(40)]]),
            f'﻿\r\n{_HEADER.upper()}\r\n007,C1,2024-07-01,"open, quote\r\n\r\nO1,C2\r\n,,,,,,,\r\n',
            "status,amount,Coupon,order_id,customer_id,STATUS,layer\ncompleted,5,X,O99,C1,no,x\n",
            f"{_HEADER},only_a_header\n",
            "",
        ],
        "../pipes": ["order_id|amount|coupon\nO1|1,5|\nO2|2|X\n"],
        "old": ['order_id,"amount", status\n'],
        "events": [
            json.dumps([make_event_record() for _ in range(60)], indent=1),
            json.dumps(
                make_event_record(
                    event_id=12, page_url={"a": [1, True]}, Event_Id="other"
                )
            ),
            json.dumps([make_event_record(), make_event_record()])[:-20],
            json.dumps([make_event_record(), 5]),
            "[]",
            " \n",
        ],
        "app_events": [
            "\r\n".join(
                json.dumps(make_event_record(device={"os": "ios", "app_version": 3}))
                for _ in range(5)
            ),
            '{"event_id": "E1", "device": null}\n\n{"event_id": "E2"\n[1]\n{} {}\n'
            '{"device": "phone"}',
        ],
        "uploads": [f"{_HEADER}\n{make_csv_line()}"],
    }
    path_templates = cycle(
        ["{}/{}.dat", "{}/_hidden {}*.gz", "/{}/../[{}]%41.é", "{}/" + "n" * 300 + "{}"]
    )
    return [
        (
            next(path_templates).format(folder, index),
            folder,
            datetime(2024, 8, 1 + index % 3 * 2),
            content,
        )
        for folder, contents in contents_by_folder.items()
        for index, content in enumerate(contents)
    ]
