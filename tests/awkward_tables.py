"""Generate small, schema-valid input tables that cover edge cases.

All data, including the corrupted text, is synthetic. The history is skewed: a third of its rows share one
order, item and timestamp. IDs have gaps and are not in time order. Timestamps have microsecond precision
and span a daylight saving time (DST) transition.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.helpers import line
from ticketrail.operators.events import EVENT_COLUMNS

START = datetime(2024, 3, 9, 23, 40)
DST_GAP_TIME = datetime(2024, 3, 31, 1, 30, 0, 250_000)

RESTAURANTS = ["north"] * 4 + ["North", "south east", "søndag", "", "zed"]
STATIONS = ["Bread Station"] * 3 + [
    "Rice Station",
    "Hot Kitchen",
    "Fryer",
    "fryer",
    "Unknown",
    "",
    'A "cold", bar',
]
ITEM_NAMES = [
    *["Plain Naan", "Pilau Rice", "Lamb Korma", "Mint Sauce"] * 4,
    *[
        "plain  naan ",
        "Plain Nan",
        "Plain Nann",
        "PILAU RICE",
        "Half Price Special",
        "Onion Bhaji",
        "Crème brûlée",
    ],
    *[
        "Cre\u0300me bru\u0302le\u0301e",
        'Chips, "large"',
        "Soup\r\nno salt",
        "w\\o nuts",
    ],
    *["पनीर टिक्का", "Hot 🌶", "Hot ～"],
    *["NA", "007", "true", "", " ", None, "Kulfi " + "with a very long note " * 40],
]
RAW_COUNTS = ["1"] * 8 + [
    "2",
    "3",
    " 3 ",
    "2.7",
    "-2.7",
    "1e1",
    "+1",
    ".5",
    "0",
    "two",
    "NaN",
    "1,000",
    "1e30",
    "",
    None,
]
PRICES = [
    "2.50",
    "2.5",
    "4.95",
    "0",
    "0",
    "0.004",
    "3.455",
    "-1.005",
    ".85",
    "1.25e1",
    "£4",
    "1e12",
    "tbc",
    "",
    None,
]
BAD_DATES = [
    "31/02/2024 10:00",
    "05/13/2024",
    "1/5/24",
    "2024-5-1",
    "01/05/2024 24:00",
    "pending",
    "",
    None,
]
DATE_LAYOUTS = [
    "%d/%m/%Y %H:%M",
    " %d/%m/%Y %H:%M:%S ",
    "%d/%m/%Y",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M",
]

ORDER_FIELDS = [
    "original_order_id",
    "order_date_raw",
    "item_name",
    "quantity",
    "product_price",
    "total_products",
]
ORDER_HEADERS = [
    [
        "Order Number",
        "Order Date",
        "Item Name",
        "Quantity",
        "Product Price",
        "Total products",
    ],
    [
        "web ORDER ID",
        " order date ",
        'item name, "as shown"',
        "quantity\nsold",
        "product price (£)",
        "total products",
    ],
    ["Order Number", "Date", "Item Name", "Qty", "Product Price", "Total Products"],
    [
        "Order ID",
        "Order Date",
        "Item Name",
        "Quantity",
        "Product Price",
        "Total Products Quantity",
    ],
]
PRICE_HEADERS = [
    ["Item Name", "Product Price"],
    ["Priced item name", "PRICE"],
    ["Item Name", "Cost"],
]

NON_EVENT_PAYLOADS = [
    b"",
    b" ",
    b"till offline",
    b"42",
    b"null",
    b"[]",
    b'"ping"',
    b'{"heartbeat": true}',
    b"{'event_id': 0}",
]
INVALID_FIELD_OVERRIDES = [
    {"quantity": "two"},
    {"quantity": 2.5, "order_hour": 2**40},
    {"item_name": 7, "order_id": {"nested": [1]}},
    {"product_price": "3.50", "order_item_value": True},
    {"product_price": 1.005, "order_item_value": 3},
    {"kitchen_station": None, "order_item_value": None},
    {"order_date": "31/03/2024", "till": {"event_id": 1}},
    {"event_time": "2024-02-30 10:00:00"},
    {"event_time": "2024-03-30T10:00:00"},
    {"event_id": "12"},
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_order_lines(rng, first_id=-30, orders=150)
    new_rows = _generate_order_lines(
        rng, first_id=history[-1]["event_id"] + 3, orders=90
    )
    corrected = [
        row | {"quantity": 9, "order_item_value": Decimal(9), "item_name": None}
        for row in history[-45:-40]
    ]
    events = (
        corrected
        + history[-40:]
        + new_rows
        + rng.sample(new_rows, 30)
        + [new_rows[0]] * 300
    )
    rng.shuffle(events)
    raw_lines = _generate_raw_lines(rng)
    prices = [
        _generate_price_row(rng, restaurant)
        for restaurant in RESTAURANTS[:-1]
        for _ in range(12)
    ]
    return {
        "order_items": rng.sample(history, len(history)),
        "order_events": events,
        "raw_order_lines": raw_lines,
        "price_lists": prices + prices[:5],
        "source_files": _generate_source_files(rng, raw_lines),
        "stream_records": _generate_stream_records(rng, new_rows),
        "archive_lines": _generate_archive_lines(rng, new_rows),
        "station_rules": [
            {
                "rule_id": 40 - 7 * index,
                "keyword": keyword,
                "kitchen_station": rng.choice(STATIONS),
            }
            for index, keyword in enumerate(
                [
                    "a",
                    "NAAN",
                    " rice",
                    "",
                    "rème",
                    "w\\o",
                    "%",
                    "🌶",
                    "long note",
                    "naan",
                ]
            )
        ],
    }


def event_document(row: dict) -> dict:
    """Convert a history row to a JSON-serializable dict in the event wire format."""
    serialized = {
        "event_time": row["event_time"].strftime("%Y-%m-%d %H:%M:%S"),
        "order_date": row["order_date"].isoformat(),
        "product_price": float(row["product_price"]),
        "order_item_value": float(row["order_item_value"]),
    }
    return {name: serialized.get(name, row[name]) for name in EVENT_COLUMNS}


def _random_timestamp(rng: random.Random) -> datetime:
    time_offset = timedelta(
        minutes=rng.choice([0, 5, 15, 20, 30, 35, 50, 110]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return (
        START
        + timedelta(days=rng.choice([0, 0, 1, 2, 7, 14, 15, 21, 21, 28, 70, 77]))
        + time_offset
    )


def _generate_order_lines(rng: random.Random, first_id: int, orders: int) -> list[dict]:
    order_specs = [{"size": rng.randint(1, 8)} for _ in range(orders)]
    order_specs[20] = {"size": 95, "kitchen_station": "Fryer", "restaurant_id": "zed"}
    order_specs[40] = {"size": 60, "item_name": None}
    order_specs[60] = {
        "size": 3 * orders,
        "restaurant_id": "north",
        "item_name": "Plain Naan",
        "kitchen_station": "Bread Station",
        "event_time": DST_GAP_TIME,
    }
    rows, event_id = [], first_id
    for order_number, spec in enumerate(order_specs):
        order_fields = {
            "restaurant_id": rng.choice(RESTAURANTS),
            "original_order_id": rng.choice([str(order_number)] * 12 + [None, ""]),
            "event_time": _random_timestamp(rng),
            "total_products": rng.choice([spec["size"]] * 4 + [0, 1, 30]),
        }
        for _ in range(spec["size"]):
            event_id += rng.choice([1] * 30 + [2, 60])
            item_fields = {
                "item_name": rng.choice(ITEM_NAMES),
                "kitchen_station": rng.choice(STATIONS),
                "quantity": rng.choice([1, 1, 1, 2, 0, -1, 25]),
                "product_price": Decimal(
                    rng.choice(["2.50", "2.50", "4.95", "0.00", "-1.01"])
                ),
            }
            bad_fields = rng.choice(
                [{}] * 60
                + [
                    {"order_hour": 3},
                    {"order_date": START.date()},
                    {"order_id": "shared"},
                ]
            )
            rows.append(
                line(event_id, **(order_fields | item_fields | spec | bad_fields))
            )
    rows[5]["order_item_value"] += 1
    return rows


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    def generate_raw_line() -> dict:
        date = _random_timestamp(rng).strftime(rng.choice(DATE_LAYOUTS))
        return {
            "restaurant_id": rng.choice(RESTAURANTS),
            "original_order_id": rng.choice(
                [str(rng.randrange(300))] * 12 + [None, "", " "]
            ),
            "order_date_raw": rng.choice(
                [date] * 40 + ["7/5/2024 8:04"] * 3 + BAD_DATES
            ),
            "item_name": rng.choice(ITEM_NAMES),
            "quantity": rng.choice(RAW_COUNTS),
            "product_price": rng.choice(PRICES),
            "total_products": rng.choice(RAW_COUNTS),
        }

    rows = [generate_raw_line() for _ in range(400)]
    duplicate = dict(
        zip(ORDER_FIELDS, ["900", "31/3/2024 1:30", "Plain Naan", "1", "", "1"])
    ) | {"restaurant_id": "north"}
    rows += rng.sample(rows, 15) + [duplicate] * 200
    rng.shuffle(rows)
    return [row | {"line_id": 3 * index} for index, row in enumerate(rows)]


def _generate_price_row(rng: random.Random, restaurant: str) -> dict:
    return {
        "restaurant_id": restaurant,
        "item_name": rng.choice(ITEM_NAMES),
        "product_price": rng.choice(PRICES),
    }


def _generate_csv_content(
    rng: random.Random, header: list[str], records: list[list]
) -> str:
    column_order = rng.sample(range(len(header)), len(header))
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff", "\ufeff" + line_ending, line_ending]))
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([header[index] for index in column_order])
    for record in records + [header]:
        fields = [record[index] for index in column_order]
        writer.writerow(rng.choice([fields] * 12 + [fields[:-1], fields + ["surplus"]]))
        buffer.write(rng.choice([""] * 12 + [line_ending]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_source_files(rng: random.Random, raw_lines: list[dict]) -> list[dict]:
    files = [
        ("north", "orders", ""),
        ("north", "prices", "\ufeff\r\n"),
        ("north", "notes", "Item Name,Price\nTea,1"),
    ]
    for restaurant in sorted(set(RESTAURANTS)):
        order_records = [
            [row[name] for name in ORDER_FIELDS]
            for row in raw_lines
            if row["restaurant_id"] == restaurant
        ]
        for index, header in enumerate(ORDER_HEADERS):
            files.append(
                (
                    restaurant,
                    "orders",
                    _generate_csv_content(rng, header, order_records[index % 2 :: 2]),
                )
            )
        for header in PRICE_HEADERS if restaurant != "zed" else []:
            price_records = [
                [rng.choice(ITEM_NAMES), rng.choice(PRICES)] for _ in range(10)
            ]
            files.append(
                (
                    restaurant,
                    "prices",
                    _generate_csv_content(rng, header, price_records),
                )
            )
    columns = ["file_id", "restaurant_id", "kind", "content"]
    return [
        dict(zip(columns, (100 - index, *file))) for index, file in enumerate(files)
    ]


def _generate_payloads(rng: random.Random, rows: list[dict]) -> list[bytes]:
    def generate_payload(row: dict) -> bytes:
        document = event_document(row) | rng.choice([{}] * 30 + INVALID_FIELD_OVERRIDES)
        document.pop(rng.choice([None] * 100 + EVENT_COLUMNS), None)
        json_options = rng.choice(
            [{}] * 4 + [{"indent": 1}, {"sort_keys": True}, {"ensure_ascii": False}]
        )
        encoded = json.dumps(document, **json_options).encode()
        return rng.choice(
            [encoded] * 40
            + [
                encoded[:-9],
                encoded.replace(b"_id", b"\xff_id"),
                rng.choice(NON_EVENT_PAYLOADS),
            ]
        )

    payloads = [
        generate_payload(row) for row in rows + rng.sample(rows, 80)
    ] + NON_EVENT_PAYLOADS
    payloads += [json.dumps(event_document(rows[1])).encode()] * 300
    rng.shuffle(payloads)
    return payloads


def _generate_stream_records(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        {
            "sequence_number": 10**12 + 1000 * index,
            "shard_id": (
                rng.choice(["shard-0"] * 30 + ["shard-1"] * 9 + ["shard-2"])
                if index > 2
                else "shard-3"
            ),
            "partition_key": rng.choice(RESTAURANTS),
            "arrival_time": DST_GAP_TIME + timedelta(seconds=7.3 * index - 4000),
            "payload": payload,
        }
        for index, payload in enumerate(_generate_payloads(rng, rows))
    ]


def _generate_archive_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    null_station_rows = [
        row | {"event_id": row["event_id"] + 10**6, "kitchen_station": None}
        for row in rows[:120]
    ]
    texts = [
        payload.decode(errors="replace").replace("\n", " ")
        for payload in _generate_payloads(rng, rows + null_station_rows)
    ]
    texts.append(
        json.dumps({"raw_data": json.dumps(event_document(rows[0] | {"event_id": -5}))})
    )
    return [
        {
            "line_id": 5 * index,
            "ingest_run": f"2024033{index // 1000}_060000",
            "line": text,
        }
        for index, text in enumerate(texts)
    ]
