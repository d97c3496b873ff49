"""Report jobs over the star schema at ``path``: a warehouse, JDBC URL or exported dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import cubes, reports, trends
from tillhouse.operators import olap
from tillhouse.sources.scratch import folder_or_scratch
from tillhouse.warehouse.catalog import define_quarterly_view
from tillhouse.warehouse.publish import publish, publish_reports
from tillhouse.warehouse.store import Warehouse, is_warehouse, open_star


def top_products(
    spark: SparkSession, path: str, year: int = 2024, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows of a year's product revenue by month and weekday/weekend."""
    return reports.top_products(open_star(spark, path), year, limit)


def top_products_per_month(
    spark: SparkSession, path: str, year: int = 2024, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue for each month of a year, split by weekday/weekend."""
    period_columns = ["month", "weekday_indicator"]
    return reports.top_products_per_period(
        open_star(spark, path), period_columns, limit, year
    )


def top_products_per_season(
    spark: SparkSession, path: str, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue for each season, across all years."""
    return reports.top_products_per_period(open_star(spark, path), ["season"], limit)


def store_quarterly_growth(
    spark: SparkSession, path: str, year: int = 2017
) -> DataFrame:
    """Compute each store's quarter-over-quarter revenue growth within a year."""
    return reports.store_quarterly_growth(open_star(spark, path), year)


def supplier_contribution(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate revenue by store, supplier and product."""
    return reports.supplier_contribution(open_star(spark, path))


def seasonal_product_sales(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate revenue by product and season, across all years."""
    return reports.seasonal_product_sales(open_star(spark, path))


def seasonal_share_meteorological(spark: SparkSession, path: str) -> DataFrame:
    """Compute the share of each product's revenue in each meteorological season."""
    return reports.weather_season_shares(open_star(spark, path))


def revenue_volatility(spark: SparkSession, path: str) -> DataFrame:
    """Compute month-over-month revenue change per store and supplier, within each year."""
    return reports.revenue_volatility(open_star(spark, path))


def revenue_volatility_cross_year(spark: SparkSession, path: str) -> DataFrame:
    """Compute month-over-month revenue change per store and supplier, across year boundaries."""
    return reports.monthly_revenue_change(open_star(spark, path), cross_year=True)


def product_affinity(spark: SparkSession, path: str, limit: int = 5) -> DataFrame:
    """Return the product pairs most often bought in the same order."""
    return reports.product_affinity(open_star(spark, path), limit)


def revenue_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Roll up revenue by store, supplier and product, with subtotals and a grand total."""
    return reports.revenue_rollup(open_star(spark, path))


def half_year_sales(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate revenue and quantity by product and half-year (H1/H2)."""
    return reports.half_year_sales(open_star(spark, path))


def daily_sales_spikes(spark: SparkSession, path: str, factor: float = 2) -> DataFrame:
    """Return daily product revenue, flagging days above ``factor`` times the product's average."""
    return reports.daily_sales_spikes(open_star(spark, path), factor)


def store_quarterly_sales(
    spark: SparkSession, path: str, view: str = "store_quarterly_sales"
) -> DataFrame:
    """Register a SQL view of revenue by store and quarter, and return it as a DataFrame.

    If ``path`` is a warehouse, the view also reflects subsequent loads.
    """
    if is_warehouse(spark, path):
        define_quarterly_view(Warehouse(spark, path), view)
    else:
        reports.store_quarterly_sales(open_star(spark, path)).createOrReplaceTempView(
            view
        )
    return spark.table(view)


def report_suite_publish(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    top_products_year: int = 2024,
    growth_year: int = 2017,
) -> DataFrame:
    """Write the ten standard reports to separate directories and return their control totals."""
    output_dir = folder_or_scratch(spark, output, "reports")
    return publish_reports(
        open_star(spark, path), output_dir, top_products_year, growth_year
    )


def sales_slice_dice(spark: SparkSession, path: str, **equals: object) -> DataFrame:
    """Filter facts by dimension attributes (default: female customers, weekends, H2 2024)."""
    equals = equals or {
        "year": 2024,
        "season": ["Summer", "Fall"],
        "weekday_indicator": "E",
        "gender": "Female",
    }
    return olap.slice_sales(open_star(spark, path), **equals)


def sales_flat_export(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Join the fact table to all five dimensions and write it as one denormalized table."""
    output_dir = folder_or_scratch(spark, output, "export")
    return publish(
        cubes.denormalize_sales(open_star(spark, path)), output_dir, "flat_sales"
    )


def calendar_drilldown(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate each store's sales at year, quarter, month and day grain."""
    return cubes.calendar_drilldown(open_star(spark, path))


def gender_sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate sales and distinct customers by store, season and gender, with all subtotals."""
    return cubes.gender_sales_cube(open_star(spark, path))


def store_year_over_year(spark: SparkSession, path: str) -> DataFrame:
    """Compute each store's monthly revenue, year-to-date total and year-over-year growth."""
    return trends.store_year_over_year(open_star(spark, path))


def store_moving_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Compute each store's gap-filled daily revenue, with trailing 7-day and 28-day totals."""
    return trends.store_moving_revenue(open_star(spark, path))


def supplier_store_share(spark: SparkSession, path: str) -> DataFrame:
    """Compute each supplier's revenue share, rank and prior-year rank per store and year."""
    return trends.supplier_store_share(open_star(spark, path))


def volatility_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarize monthly revenue volatility per store and supplier over the full history."""
    return trends.volatility_summary(open_star(spark, path))
