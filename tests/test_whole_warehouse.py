"""End-to-end tests of table creation, loading and reporting, in the catalog and in a database."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.tables import collect_sorted_rows, write_table
from tillhouse import schemas
from tillhouse.plans import loads
from tillhouse.schemas import REJECTS, STAR_TABLES
from tillhouse.sources import jdbc
from tillhouse.warehouse.store import Warehouse

# Synthetic feed lines, prefixed with their arrival month. The third is a duplicate sale and the
# fourth is invalid.
LINES = [
    (1, "1", "1/7/2025 9:05", "1", "2", "1"),
    (11, "2", "11/7/2025 9:05", "1", "3", "1"),
    (11, "1", "1/7/2025 9:05", "1", "9", "1"),
    (12, "3", "12/7/2025 9:05", "99", "1", "1"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("shop")
    feed_rows = [
        (n, datetime(2025, month, 8), *line) for n, (month, *line) in enumerate(LINES)
    ]
    write_table(folder, schemas.TRANSACTION_FEED, feed_rows)
    product_row = (1, "1", " Café ", "10$", "1", None, "1", "North")
    write_table(folder, schemas.PRODUCT_MASTER, [product_row])
    write_table(folder, schemas.CUSTOMER_MASTER, [(1, "1", "Customer One", " Female")])
    for table_spec in STAR_TABLES:
        write_table(folder, table_spec, [])
    return str(folder)


def list_published_reports(output_dir: Path) -> list[Path]:
    return [
        report for report in output_dir.iterdir() if not report.name.startswith("_")
    ]


def test_rerun_replaces_named_warehouse_and_reports(spark, shop, tmp_path):
    paths = {
        "location": str(tmp_path / "warehouse"),
        "output": str(tmp_path / "reports"),
    }
    for _ in range(2):
        rollup_df = loads.warehouse_lifecycle(spark, shop, "whole_life", **paths)
        assert collect_sorted_rows(rollup_df.select("rolled_up", "total_revenue")) == [
            (level, 50) for level in range(4)
        ]
        assert spark.table("whole_life.fact_sales").count() == 2
    assert len(list_published_reports(tmp_path / "reports")) == 10
    assert Warehouse(spark, paths["location"])[REJECTS].read().count() == 1


def test_live_view_survives_empty_load_and_is_visible_to_other_sessions(spark, shop):
    result_df = loads.warehouse_live_view(
        spark, shop, "whole_view", cutover="2020-01-01"
    )
    assert collect_sorted_rows(result_df) == [(2, "North", 1, 20), (2, "North", 4, 30)]
    other_session_df = spark.newSession().table("whole_view.store_quarterly_sales")
    assert collect_sorted_rows(other_session_df) == [("North", 1, 20), ("North", 4, 30)]
