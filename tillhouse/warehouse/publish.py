"""Handing results to analysts as folders of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.analytics import reports
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_CUSTOMER, REVENUE_TYPE, STAR_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.files import ZSTD_OPTIONS, Location
from tillhouse.sources.table import new_label

# Marks a folder as one that this library made, and may therefore move aside.
_OWNERSHIP_MARKER = "_tillhouse"
_RETIRED_DIR = "_retired"


def publish(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write rows as the plain Parquet folder ``folder/name`` and return them as written.

    The new edition is complete before it takes the place of the earlier one, which is `retire`d.
    """
    draft = folder / new_label("_draft")
    edition = folder / name
    rows.write.options(**ZSTD_OPTIONS).parquet(str(draft))
    (draft / _OWNERSHIP_MARKER).create_once("")
    archive_output(edition)
    draft.rename(edition)
    return folder.spark.read.schema(rows.schema).parquet(str(edition))


def claim_output_folder(folder: Location) -> None:
    """Take a new or empty folder for output that a later run may replace."""
    if folder.names():
        raise FileExistsError(f"{folder} already exists")
    (folder / _OWNERSHIP_MARKER).create_once("")


def archive_output(output: Location) -> None:
    """Keep earlier output in ``_retired`` beside it, where no Parquet reader looks.

    A folder with anything else in it is refused.
    """
    if not (names := output.names()):
        return
    if _OWNERSHIP_MARKER not in names:
        raise FileExistsError(f"{output} already exists and is no earlier output")
    output.rename((output.parent / _RETIRED_DIR).make_folder() / new_label(output.name))


def list_archived_folders(folder: Location) -> list[str]:
    """The replaced output below this folder, for a retention job to clear."""
    return [
        str(folder / _RETIRED_DIR / name) for name in (folder / _RETIRED_DIR).names()
    ]


def publish_reports(
    star: Star, folder: Location, top_products_year: int = 2024, growth_year: int = 2017
) -> DataFrame:
    """Publish the ten standard reports from one state of the star.

    Returns each report's row count and control total, computed from what was written.
    """
    opened = {
        layout: star[layout] for layout in STAR_TABLES if layout is not DIM_CUSTOMER
    }
    state = Star(opened.__getitem__)
    # Each report with its parameters and the column that its control total sums.
    suite = [
        (reports.product_affinity, {}, "frequency"),
        (reports.top_products, {"year": top_products_year}, "total_revenue"),
        (reports.store_quarterly_growth, {"year": growth_year}, "current_revenue"),
        (reports.supplier_contribution, {}, "supplier_contribution"),
        (reports.seasonal_product_sales, {}, "total_sales"),
        (reports.revenue_volatility, {}, None),
        (reports.revenue_rollup, {}, "total_revenue"),
        (reports.half_year_sales, {}, "total_revenue"),
        (reports.daily_sales_spikes, {}, "daily_total"),
        (reports.store_quarterly_sales, {}, "total_quarterly_sales"),
    ]

    def run(entry: tuple) -> DataFrame:
        report, parameters, summed = entry
        written = publish(report(state, **parameters), folder, report.__name__)
        total = f"coalesce(sum({summed}), 0)" if summed else "NULL"
        return written.selectExpr(
            f"'{report.__name__}' AS report",
            "count(*) AS row_count",
            f"CAST({total} AS {REVENUE_TYPE}) AS control_total",
        )

    return reduce(DataFrame.union, map_concurrently(folder.spark, run, suite))
