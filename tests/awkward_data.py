"""Synthetic, deliberately corrupted test data sampled from lists of edge-case values."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orderlens import schemas
from orderlens.sources.exports import BYTE_ORDER_MARK, HEADER
from tests.support import make_arrow_table

TEXT, TIME = StringType(), TimestampNTZType()
WIDE_TYPES = {
    "order_date": TIME,
    "ship_date": TIME,
    "unit_price": DecimalType(14, 2),
    "total_price": DecimalType(18, 2),
}
WIDE_PRODUCTION_SCHEMA = schemas.build_schema(
    id=LongType(),
    **(schemas.CLEAN_ORDER_TYPES | WIDE_TYPES),
    loaded_at=TIME,
    data_quality_flags=TEXT,
    created_at=TIME,
)
EXPORT_LINES_SCHEMA = schemas.build_schema(
    file_name=TEXT, line_no=LongType(), line_text=TEXT
)
CITY_REVIEWS_SCHEMA = schemas.build_schema(
    review_id=LongType(), spelling=TEXT, city=TEXT, reviewed_on=DateType()
)

DATES = (
    "3/5/2024|03/05/2024| 12/31/2023 |2/29/2024|2/29/2023|02/30/2024|25/03/2024|3/5/24|0/5/2024|"
    "2024-03-05|2024/3/5|2024-03/05|2024-13-01|2024-03-05 10:00|0000-01-01|0001-01-01|1582-10-10|"
    "Mar 05, 2024|MARCH 5, 2024|may 1, 2024|Sept 5, 2024|Mar  5, 2024|Mar 5 2024|Feb 30, 2024|"
    "12/31/9999|3/5/2024\t|3/5/2024\n|٣/٥/٢٠٢٤|TBD"
).split("|")
QUANTITIES = (
    "1|-1| -01 |+2|003|0|-0|2.0|-1.0|two|-1\t|2147483647|2147483648|-2147483648".split(
        "|"
    )
)
PRICES = (
    "19.99|$19.99|250|007.5|$1,234.56|USD 45.10|45.1 usd|U$SD5|US D5|($1,200.50)|-7.25|$(5.00)|"
    " (5.00)|(-5)|-(5)|--5|+5|(5|()|-|.|.5|5.|1.234,56|1.234.56|1.234.567|1,234.567|12,50|1.000|"
    "0.125|0,125|-0.004|1 000|12,34,56|99999999.99|99999999.995|100000000|1e3|5\t|5\n|€5|NaN|free"
).split("|") + ["0" * 60 + "1.50", "9" * 60, "1." + "4" * 60]
CITIES = (
    "Paris|PARIS | paris|aPris|Pariss|Prais|Parix|Paris, FR|Berlin|eBrlin|Brelin|Berln|Bonn|Bon|"
    "Krakow|Zürich|ZÜRICH|Zu\N{COMBINING DIAERESIS}rich|Zurich|a_b|axb|a\\b|a'b|100%|🌿ton|t🌿on|x|y|"
    "Oslo|Olso|Oslo\t|Nowhere"
).split("|") + [
    "Paris " + "by the gate " * 30,
    "Paris " + "by the gate " * 29 + "by the gaet",
]

RAW_SAMPLES = {
    "order_id": [
        "ord-1",
        " ORD-1",
        "ORD-1 ",
        "ORD-1\t",
        *[f"ORD-{n}" for n in range(120)],
    ],
    "customer_id": [
        "cust-1",
        " CUST-2",
        "CUST-3 ",
        "CÜST-4",
        "cüst-4",
        "CUST-1",
        "CUST-2",
        "C-9",
    ],
    "order_date": DATES,
    "ship_date": DATES,
    "product_id": ["P-1", "p-1", "P-1 ", " P-1", *[f"P-{n}" for n in range(25)]],
    "product_category": [
        "Toys",
        "TOYS",
        "toys ",
        " Toys",
        "Café",
        "CAFÉ",
        "Cafe",
        "Books\xa0",
    ],
    "product_name": [
        "Quolm Headset 215",
        "QUOLM HEADSET 215 ",
        'Lamp, 27"',
        "in\\out",
        "é🌿" * 150,
    ],
    "quantity": QUANTITIES,
    "unit_price": PRICES,
    "total_price": PRICES,
    "discount_code": [
        "save10",
        " SAVE10",
        "été10",
        "NA",
        " na",
        "None ",
        "null",
        "n/a",
        "\t",
    ],
    "payment_method": "CC| cc|cod |Pay Pal|Pay  Pal|PAYPAL|Cash on Delivery|IOU".split(
        "|"
    ),
    "city": CITIES,
    "zip_code": ["75001", " 75001 ", "75001.0", "150", "0150", "ec1a", "EC1A"],
    "order_status": [
        "Delivered",
        "DELIVRED",
        " delivered",
        "delivered ",
        "canceled",
        "Returned",
    ],
}
AMOUNTS = [
    None,
    *map(Decimal, "0 0.01 0.99 1.00 9.99 10.00 10.01 -10.00 20.00 100.00".split()),
]
DAYS = [
    date(2022, 12, 31),
    *[date(2023, 1, day) for day in (1, 30, 31)],
    date(2023, 5, 2),
]
TYPED_SAMPLES = {
    "order_date": [None, *DAYS, date(2023, 7, 1), date(2023, 12, 31)],
    "ship_date": [None, *DAYS, date(2024, 1, 2)],
    "quantity": [None, 0, 1, 1, -1, 2, 2**31 - 1, -(2**31)],
    "unit_price": [*AMOUNTS, Decimal("99999999.99")],
    "total_price": [*AMOUNTS, Decimal("-99999999.99")],
}
# Covers both sides of midnight and a time in the DST gap of the session time zone.
TIMESTAMPS = [
    datetime(2023, 1, 5),
    datetime(2023, 9, 24, 2, 30),
    datetime(2023, 11, 30, 23, 59, 59, 999999),
    datetime(2023, 12, 1),
]
RULES = [
    (-5, "patch", "B", "C", "BRELIN", "Berlin"),
    (1, "a", "a", "b", "%pris%", "Paris"),
    (2, "a", "a", "b", "a_b", "Underscore"),
    (3, "a", "a", "b", "a\\b", "Backslash"),
    (4, "a", "a", "b", "%'%", "Quote"),
    (5, "b", "b", "f", "b%l%n", "Berlin"),
    (6, "b", "b", "f", "%lin", "BERLIN"),
    (7, "b", "b", "f", "%rlin%", "Dublin"),
    (8, "o", "o", None, "paris%", "Paris"),
    (9, "o", "o", None, "%ÜRICH", "Zürich"),
    (10, "o", "o", None, "🌿%", "Oslo "),
    (11, "o", "o", None, "never${x}", "Nowhere"),
    (2**40, "x", "x", "y", "%", "Anything"),
]
ZIPS = [
    ("Paris", "75001"),
    ("Paris", "75001"),
    ("PARIS ", "75000"),
    ("Berlin", "EC1A"),
    ("Oslo", "0150"),
    ("Zürich", None),
    (" Bonn", "53111"),
    ("Unvisited", "1"),
    (None, "2"),
    ("", "3"),
]


def write_dataset(output_dir: Path, size: int) -> str:
    """Write all tables as Parquet, with roughly ``size`` rows in each orders table."""
    rng = random.Random(5)
    landing = [_random_raw_row(rng) for _ in range(size // 3)]
    raw_rows = [_random_raw_row(rng) for _ in range(size)] + landing[::4]
    raw_rows += [
        row | {"city": rng.choice(CITIES)} for row in raw_rows[::9]
    ] + raw_rows[::7]
    staged = [row | {"loaded_at": rng.choice(TIMESTAMPS)} for row in raw_rows]
    published = [_random_published_row(rng, 2**33 + 3 * n) for n in range(size)]
    backup = [_widen_row(rng, row) for row in published[::2]]
    backup += [
        _widen_row(rng, _random_published_row(rng, n)) for n in range(size // 20)
    ]
    reviews = [
        (
            n,
            _random_raw_value(rng, "city"),
            rng.choice(["Paris", "", None]),
            date(2023, 1 + n % 12, 1),
        )
        for n in range(size // 4)
    ]
    tables = {
        "export_lines": (_generate_export_lines(rng, landing), EXPORT_LINES_SCHEMA),
        "landing_orders": (landing + landing[:5], schemas.LANDING_SCHEMA),
        "raw_orders": (staged + staged[:5], schemas.STAGING_SCHEMA),
        "published_orders": (published, schemas.PRODUCTION_SCHEMA),
        "orders_backup": (backup, WIDE_PRODUCTION_SCHEMA),
        "city_rules": (RULES[:size], schemas.CITY_RULES_SCHEMA),
        "city_zip_mapping": (ZIPS[:size], schemas.CITY_ZIPS_SCHEMA),
        "city_reviews": (reviews, CITY_REVIEWS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_raw_value(rng, column):
    return rng.choice([None, "", "  "] if rng.random() < 0.12 else RAW_SAMPLES[column])


def _random_raw_row(rng):
    row = {column: _random_raw_value(rng, column) for column in RAW_SAMPLES}
    return (
        row | {"order_id": "ORD-0", "customer_id": "CUST-1"}
        if rng.random() < 0.2
        else row
    )


def _random_published_row(rng, row_id):
    values = {column: rng.choice(samples) for column, samples in TYPED_SAMPLES.items()}
    return (
        _random_raw_row(rng)
        | values
        | {"id": row_id, "created_at": rng.choice(TIMESTAMPS)}
    )


def _widen_row(rng, row):
    end_of_day = timedelta(days=1, microseconds=-1)
    timestamps = {
        column: row[column]
        and datetime.combine(row[column], time()) + end_of_day * rng.randint(0, 1)
        for column in schemas.DATE_COLUMNS
    }
    overrides = [
        {},
        {},
        {"city": None, "quantity": 7},
        {"order_date": None, "data_quality_flags": "missing order_id"},
        {"unit_price": Decimal("100000000.00")},
        {"total_price": Decimal("-100000000.00"), "unit_price": None},
    ]
    return row | timestamps | rng.choice(overrides)


def _generate_export_lines(rng, rows):
    def format_csv_field(value):
        text = (value or "").replace("\n", "")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = []
    for row in rows:
        line = ",".join(format_csv_field(value) for value in row.values())
        malformed = [
            line[:40],
            line + ",",
            '"' + line,
            line.replace(",", ";"),
            "",
            " ",
            HEADER,
        ]
        lines += [line, rng.choice([line, "," * 14, *malformed])]
    files = {
        "orders.csv": lines[::3],
        "März 100%+1.csv": lines[1::3],
        "_late=1.gz": lines[2::3],
    }
    return [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(
            [BYTE_ORDER_MARK + HEADER, *file_lines] if file_lines else [], 1
        )
    ]
