"""Test that product name reports shuffle on IDs while still grouping exactly by name."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.tables import create_df, get_query_plan, collect_rows
from tillhouse.analytics import reports
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_DATE, DIM_PRODUCT, FACT_SALES

# Covers shared and null names. ID 5 is duplicated, ID 6 has two names, and ID 9 is missing.
PRODUCTS = [
    (1, "Z"),
    (2, "Z"),
    (3, None),
    (4, None),
    (5, "B"),
    (5, "B"),
    (6, "A"),
    (6, "C"),
]
ORDERS = {1: [1, 2, 3, 9, 9, 9, 9], 2: [2, 4, 5, 6, 6], 3: [1, 3, 5, None]}
NAMED_ORDER_LINES = [
    (order_id, product_id, name)
    for order_id, product_ids in ORDERS.items()
    for product_id in product_ids
    for dim_product_id, name in PRODUCTS
    if dim_product_id == product_id
]


@pytest.fixture(params=["10m", "-1"])
def star(spark, request):
    """Return a star schema where each order ID is its day of month and each sale amount is 1."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    unit_price = Decimal(1)
    rows_by_table = {
        FACT_SALES: [
            (n, 1, p, 1, n, 1, 1, unit_price, unit_price)
            for n in ORDERS
            for p in ORDERS[n]
        ],
        DIM_PRODUCT: [(*product, unit_price) for product in PRODUCTS],
        DIM_DATE: [
            (n, date(2020, 1, n), n, 1, 1, 2020, "Winter", "Weekday") for n in ORDERS
        ],
    }
    return Star(lambda spec: create_df(session, rows_by_table[spec], **spec.types))


def test_daily_totals_are_not_shuffled_by_name(star):
    report_df = reports.daily_sales_spikes(star)
    assert not re.search(r"hashpartitioning\(product_name", get_query_plan(report_df))
    expected = Counter((name, order_id) for order_id, _, name in NAMED_ORDER_LINES)
    actual = [
        ((name, sale_date.day), total)
        for name, sale_date, total, *_ in collect_rows(report_df)
    ]
    assert Counter(actual) == Counter(expected.items())
