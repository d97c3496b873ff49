"""Generate a synthetic edge-case dataset. Malformed text is intentional.

Covers extreme and negative IDs, duplicate and null names, an order with over 512 products, key
skew (one customer and one product each have a third of the lines), ties, returns that offset sales,
timestamps in a DST gap, and existing facts whose store or date dimension arrives late via the feed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.tables import write_table
from tillhouse import schemas

MAX_BIGINT = 2**63 - 1
NAMES = [
    *(None, "", " Tea", "Tea", "tea", "Té", "Té", "～", "\U0001f375"),
    *('a, "b"', "x" * 5000),
]
COMMON_PRODUCT_IDS = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -3, 0, MAX_BIGINT]
CATALOGUE_IDS = sorted({*COMMON_PRODUCT_IDS, *range(100, 630)})
CUSTOMER_IDS = [*[1] * 20, *range(2, 40), -1, MAX_BIGINT]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "7.0",
    "1e3",
    "x",
    "\u0663",
    "\u00a01",
    "9" * 30,
    "+",
    "1\x7f",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2025-03-01 10:00",
        "3/1/2025",
        "1/1/0 0:00",
        "12/32/9999 0:00",
        "3/1/20255 1:00",
    ),
    *(
        "2/30/2025 10:00",
        "0/0/2025 25:61",
        "13/1/0 0:00",
        "10/10/1582 1:00",
        "12/31/9999 23:59",
    ),
    *("3/9/2025 2:30", "11/2/2025 1:30", "\t3/1/2025   9:5 PM", "12/31/1969 23:45"),
    "6/1/2020 8:00",
]


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    lines = generate_order_lines(rng)
    start_ts = datetime(2025, 9, 30, 20, 0, 0, 500)
    feed = [
        (3 * n - 50, start_ts + timedelta(minutes=n), *line)
        for n, line in enumerate(lines)
    ]
    feed.append(
        (10**12, datetime(2025, 3, 9, 2, 30), "9", "4/1/2025 0:00", "2", "1", "2")
    )
    tables = {
        schemas.TRANSACTION_FEED: feed,
        schemas.PRODUCT_MASTER: [
            (n - 3, *row) for n, row in enumerate(generate_product_rows(rng))
        ],
        schemas.CUSTOMER_MASTER: [
            (2 * n, *row) for n, row in enumerate(generate_customer_rows(rng))
        ],
        schemas.CSV_LINES: _generate_raw_file_lines(rng),
        **_generate_star_tables(rng),
    }
    for spec, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, spec, rows)
    return str(data_dir)


def _random_number_string(rng: random.Random, value: int) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(INVALID_NUMBERS)
    return rng.choice([f"{value}"] * 5 + [f" {value}\t", f"{value:+}", f"{value:025}"])


def generate_product_rows(rng: random.Random) -> list[tuple]:
    def make_row(
        product_id: object, price: str | None, supplier_id: str | None = None
    ) -> tuple:
        store_id = rng.choice(
            ["1", "S-2", "-3", "web", None, "2147483648", "0 4", "77"]
        )
        names = [rng.choice(NAMES) for _ in range(3)]
        supplier_id = supplier_id or str(rng.randint(1, 12))
        return (product_id, names[0], price, supplier_id, names[1], store_id, names[2])

    prices = ["10.00$", "$2.5", " 1.005 ", "-1.005$", "1e1", ".5", "3.", "0", "1$0"]
    edge_case_rows = [
        make_row("6", "n/a"),
        make_row("7", "1.00", "none"),
        make_row("8", "99999999.99"),
        make_row("x", "1"),
    ]
    valid_rows = [
        make_row(str(product_id), rng.choice(prices)) for product_id in CATALOGUE_IDS
    ]
    supplier_chain = [
        (None, None, None, str(500 + n + offset), f" link {n}", None, None)
        for n in range(40)
        for offset in (0, 1)
    ]
    return [
        *edge_case_rows,
        *valid_rows,
        make_row("001", "99.00"),
        make_row("9", "1,50"),
        make_row("10", "1e8"),
        *supplier_chain,
    ]


def generate_customer_rows(rng: random.Random) -> list[tuple]:
    genders = ["Female", "Male", " Female\t", " ", "", None, "\u00a0Male"]
    raw_ids = [
        _random_number_string(rng, customer_id)
        for customer_id in CUSTOMER_IDS
        if customer_id % 5
    ]
    return [
        (customer_id, rng.choice(NAMES), rng.choice(genders)) for customer_id in raw_ids
    ]


def generate_order_lines(rng: random.Random, wide_order: bool = True) -> list[tuple]:
    lines = []
    for _ in range(600):
        order_id = rng.choice([*range(1, 90), -5, MAX_BIGINT])
        ts = datetime(2025, 2, 27, 22) + timedelta(
            minutes=rng.choice([15, 31]) * (order_id % 97)
        )
        ts += timedelta(days=rng.choice([0, 0, 0, 1, 10]))
        order_date = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
        lines.append(
            (
                _random_number_string(rng, order_id),
                rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else order_date,
                _random_number_string(
                    rng, rng.choice([*COMMON_PRODUCT_IDS, 9, 50, 51, 52])
                ),
                _random_number_string(
                    rng, rng.choice([1, 1, 1, 2, 9, 0, -1, -1, 2**31 - 1, 2**31])
                ),
                _random_number_string(rng, rng.choice(CUSTOMER_IDS)),
            )
        )
    if wide_order:
        lines += [
            ("1000", "3/1/2025 9:00", str(product_id), "1", "3")
            for product_id in CATALOGUE_IDS
        ]
    lines += rng.choices(lines, k=40)
    rng.shuffle(lines)
    return lines


def _generate_raw_file_lines(rng: random.Random) -> list[tuple]:
    def to_csv_line(fields: tuple) -> str:
        buffer = io.StringIO()
        num_fields = rng.choice(
            [len(fields)] * 12 + [2, len(fields) + 1, len(fields) + 2]
        )
        csv.writer(buffer).writerow((*fields, None, "more")[:num_fields])
        return buffer.getvalue().removesuffix("\r\n")

    new_products = [
        ("50", "New", "4$", "1", "S", "9", "T"),
        ("51", "Bad", "?", "1", "S", "9", "T"),
    ]
    products = (
        new_products + generate_product_rows(rng)[:40] + generate_product_rows(rng)[:20]
    )
    orders = generate_order_lines(rng, wide_order=False)
    files = [
        (-2, "products", "id,name", "", products[:30]),
        (-10, "products", "", "\r", products[30:]),
        (3, "customers", "1,Not A Customer,Male", "\r", generate_customer_rows(rng)),
        (20, "transactions", '"unclosed', "", orders[:300]),
        (100, "transactions", "\ufeffOrder", "\r", orders[300:]),
        (101, "transactions", "only a header", "", []),
    ]
    return [
        (file_no, 5 + 7000 * n, kind, line + line_ending)
        for file_no, kind, header, line_ending, rows in files
        for n, line in enumerate([header, " \t", *map(to_csv_line, rows), ""])
    ]


def _generate_star_tables(rng: random.Random) -> dict:
    def make_date_row(date_id: int, day: date) -> tuple:
        quarter = (day.month + 2) // 3
        season = ["Winter", "Spring", "Summer", "Fall"][quarter - 1]
        day_type = "WWWWWEE"[day.weekday()]
        return (date_id, day, day.day, day.month, quarter, day.year, season, day_type)

    days = {
        date(year, 1, 1) + timedelta(days=rng.randrange(365))
        for year in (2016, 2017, 2017, 2018, 2023, 2024, 2024, 2025)
        for _ in range(14)
    }
    date_rows = [make_date_row(int(f"{day:%Y%m%d}"), day) for day in sorted(days)]
    date_rows += [make_date_row(n, row[1]) for n, row in enumerate(date_rows[::9])]
    date_rows.append(make_date_row(20990101, date(2024, 8, 3)))
    date_ids = [row[0] for row in date_rows] + [20200601, -MAX_BIGINT]

    def make_fact_row(
        order_id: int, customer_id: int | None, product_id: int, date_id: int
    ) -> tuple:
        quantity = rng.choice([1, 1, 1, -1, 0, 7])
        price = Decimal(rng.choice([5, 5, 5, 8]))
        store_id = rng.choice([1, 1, 2, -1, 77, 78])
        supplier_id = rng.randint(1, 5)
        amount = quantity * price
        return (
            order_id,
            customer_id,
            product_id,
            store_id,
            date_id,
            supplier_id,
            quantity,
            price,
            amount,
        )

    facts = []
    for order_id in range(60, 400):
        customer_id, date_id = rng.choice([*CUSTOMER_IDS, None, 999]), rng.choice(
            date_ids
        )
        product_ids = rng.choices([*COMMON_PRODUCT_IDS, 4444], k=rng.randint(1, 7))
        facts += [
            make_fact_row(order_id, customer_id, product_id, date_id)
            for product_id in product_ids
        ]
        if order_id % 20 == 0:
            facts.append(make_fact_row(order_id, None, 2, rng.choice(date_ids)))
    facts += [
        make_fact_row(MAX_BIGINT, 1, product_id, rng.choice(date_ids))
        for product_id in CATALOGUE_IDS
    ]
    facts += rng.choices(facts, k=60)
    genders = ["Female", "Female", "Male", " Female", "female", "", None]
    return {
        schemas.FACT_SALES: facts,
        schemas.DIM_DATE: date_rows,
        schemas.DIM_STORE: [(1, "Mall"), (2, "Mall"), (-1, None), (5, "Shut")],
        schemas.DIM_SUPPLIER: [
            (1, None),
            (2, "Tea"),
            (3, "Tea"),
            (4, "Co"),
            (-MAX_BIGINT, "link 39"),
        ],
        schemas.DIM_CUSTOMER: [
            (customer_id, rng.choice(NAMES), rng.choice(genders))
            for customer_id in sorted(set(CUSTOMER_IDS))
        ],
        schemas.DIM_PRODUCT: [
            (
                product_id,
                rng.choice(NAMES[:-1] + [f"P{product_id}"] * 9),
                Decimal(product_id % 11),
            )
            for product_id in CATALOGUE_IDS
        ],
    }
