"""Tests of product sales trends against hand-computed values and a NumPy least-squares fit."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.tables import write_table
from tillhouse.plans import products
from tillhouse.schemas import DIM_DATE, FACT_SALES

NUM_QUARTERS = 11
# Quarterly revenue per product, ending at the last quarter. A 0 means the quarter has no fact row.
SERIES = {
    "repeating": [10, 90, 0, 7, 10, 90, 0, 7, 10, 90, 0],
    "rising": [10, 50, 20, 30, 15],
    "young": [1, 2, 0, 0],
    "returned": [5, 0, 0, 0, -9, 0],
    "uneven": [3, 0, 41, -6, 0, 0, 18, 77, 2, 0],
}


@pytest.fixture(scope="module")
def trends(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("trend")
    quarter_starts = [
        date(2020 + (n + 2) // 4, 3 * ((n + 2) % 4) + 1, 1) for n in range(NUM_QUARTERS)
    ]
    write_table(
        folder,
        DIM_DATE,
        [(n, day, *[None] * 6) for n, day in enumerate(quarter_starts)],
    )
    facts = [
        (date_id, None, product_id, 1, date_id, 1, amount, Decimal(1), Decimal(amount))
        for product_id, series in enumerate(SERIES.values())
        for date_id, amount in enumerate(series, start=NUM_QUARTERS - len(series))
        if amount
    ]
    write_table(folder, FACT_SALES, facts)
    rows = products.product_sales_trend(spark, str(folder)).collect()
    return {list(SERIES)[product_id]: tuple(metrics) for product_id, *metrics in rows}


def test_trends_match_hand_computed_values(trends):
    assert trends["repeating"] == (11, 314, 0, 0)
    assert trends["rising"] == (5, 125, 5, 20)
    assert trends["young"] == (4, 3, None, None)
    assert trends["returned"] == (6, -4, -7, None)


def test_trend_matches_least_squares_slope_with_seasonal_intercepts(trends):
    quarter_index = np.arange(len(SERIES["uneven"]))
    design_matrix = np.column_stack([quarter_index / 4, np.eye(4)[quarter_index % 4]])
    slope = np.linalg.lstsq(design_matrix, SERIES["uneven"])[0][0]
    assert trends["uneven"][2] == pytest.approx(slope)
