"""Tests that streaming results are correct after each batch and across failures and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from tests.tables import create_df, collect_sorted_rows, write_table
from tillhouse.plans import streams_sql
from tillhouse.schemas import (
    CUSTOMER_MASTER,
    FACT_SALES,
    PRODUCT_MASTER,
    TRANSACTION_FEED,
)
from tillhouse.streaming import boards
from tillhouse.warehouse.load import StarLoader

BOARD_QUERIES = {
    boards.LoadReconciliation: streams_sql.STREAM_LOAD_RECONCILIATION,
    boards.HourlyRevenue: streams_sql.STREAM_STORE_HOURLY_REVENUE,
    boards.TopProducts: streams_sql.STREAM_TOP_PRODUCTS,
    boards.DailySpikes: streams_sql.STREAM_DAILY_SPIKES,
    boards.BasketPairs: streams_sql.STREAM_BASKET_PAIRS,
    boards.CustomerVisits: streams_sql.STREAM_CUSTOMER_VISITS,
}

# Fields: order ID, timestamp, product ID, quantity, customer ID.
FIRST_BATCH = [
    ("1", "3/3/2025 9:00", "1", "1", "7"),
    ("2", "3/3/2025 10:00", "2", "1", "7"),
    ("3", "3/4/2025 9:00", "1", "5", "8"),
    *(("4", "3/5/2025 9:00", str(product_id), "2", "9") for product_id in range(2, 8)),
    ("5", "3/5/2025 9:00", "99", "1", "9"),
]
# A late-arriving sale that merges two visits, a return that cancels a spike, a return that demotes
# a top product, a duplicate with a changed quantity, and an extra line for an existing order.
SECOND_BATCH = [
    ("6", "3/3/2025 9:30", "3", "1", "7"),
    ("7", "3/4/2025 9:31", "1", "-3", "8"),
    ("8", "3/6/2025 9:00", "7", "-2", "9"),
    ("1", "3/3/2025 9:00", "1", "50", "7"),
    ("4", "3/5/2025 9:10", "1", "1", "9"),
]


class FailingBoard(boards.MaterializedView):
    """A view that raises when ``broken`` is set, after the other views have written their batch."""

    broken = False

    def update(self, batch):
        if self.broken:
            raise OSError("this board's disk is full")

    def read(self):
        raise NotImplementedError


def test_visit_rebuild_scans_only_the_affected_time_range(
    spark, folder, nothing_is_small, capsys
):
    view = boards.CustomerVisits(folder)
    null_columns = ("order_ts", "order_id", "store_id", "sale")
    null_exprs = (
        f"CAST(NULL AS {boards.LEDGER.types[name]}) AS {name}" for name in null_columns
    )
    history_df = spark.range(0, 400_000, 100).selectExpr(
        "id AS slot", "7L AS customer_id", *null_exprs
    )
    view.timeline.append(history_df, "history")
    sales_df = view.sales_at(
        create_df(spark, [(7, 300), (8, 400)], customer_id="bigint", slot="bigint")
    )
    assert [row[:2] for row in collect_sorted_rows(sales_df)] == [(300, 7)]
    assert sum("visit_timeline" in file for file in sales_df.inputFiles()) == 1
    sales_df.explain("formatted")
    assert "GreaterThanOrEqual(slot,300)" in capsys.readouterr().out
