"""The standard sales reports.

A report includes every fact row, including duplicates and returns, that has a match in each
dimension it reads. Reports that group by name merge ids with the same name, and treat a null name
as its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.analytics.affinity import top_name_pairs
from tillhouse.functions import money
from tillhouse.operators.names import NAME_KEY, ProductNames
from tillhouse.operators.olap import (
    with_period_change,
    aggregate_sales,
    sales_rollup,
    with_group_average,
)
from tillhouse.operators.pairs import Baskets
from tillhouse.operators.ranking import sort_report, top_k
from tillhouse.operators.sizing import repartition_by_key, task_count
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_STORE, FACT_SALES

SUPPLY_CHAIN_COLUMNS = ("store_name", "supplier_name", "product_name")


def top_products(star: Star, year: int = 2024, k: int = 5) -> DataFrame:
    """Return the first ``k`` rows of a year's product revenue, by month, day type and revenue.

    The limit applies to the whole report; `top_products_per_period` applies it to every period.
    """
    totals = aggregate_sales(
        star, ["product_name", "month", "weekday_indicator"], year=year
    ).selectExpr(
        "product_name", "month", "weekday_indicator", "revenue AS total_revenue"
    )
    return top_k(
        totals, ["month", "weekday_indicator", "-total_revenue", "product_name"], k
    )


def top_products_per_period(
    star: Star, period_cols: Sequence[str], k: int = 5, year: int | None = None
) -> DataFrame:
    """Return the top ``k`` product names by revenue per period, across all years by default."""
    year_filter = {} if year is None else {"year": year}
    totals = aggregate_sales(star, [*period_cols, "product_name"], **year_filter)
    ranked = top_k(totals, ["-revenue", "product_name"], k, period_cols)
    report = ranked.selectExpr(
        *period_cols, "rank", "product_name", "revenue AS total_revenue"
    )
    return sort_report(report, [*period_cols, "rank"])


def store_quarterly_growth(star: Star, year: int = 2017) -> DataFrame:
    """Return each store's quarter-over-quarter revenue growth in percent, within one year."""
    totals = aggregate_sales(star, ["store_id", "quarter"], year=year)
    report = with_period_change(totals, ["store_id"], "quarter", "revenue").selectExpr(
        "store_id",
        "quarter AS current_quarter",
        "revenue AS current_revenue",
        "previous AS previous_revenue",
        "change AS growth_rate",
    )
    return sort_report(report, ["store_id", "current_quarter"])


def supplier_contribution(star: Star) -> DataFrame:
    """Return each supplier's revenue contribution by store and product."""
    totals = aggregate_sales(star, SUPPLY_CHAIN_COLUMNS)
    return sort_report(
        totals.selectExpr(*SUPPLY_CHAIN_COLUMNS, "revenue AS supplier_contribution"),
        ["store_name", "supplier_name", "-supplier_contribution", "product_name"],
    )


def seasonal_product_sales(star: Star) -> DataFrame:
    """Return revenue by product and season, across all years."""
    totals = aggregate_sales(star, ["product_name", "season"])
    report = totals.selectExpr("product_name", "season", "revenue AS total_sales")
    return sort_report(report, ["season", "-total_sales", "product_name"])


def weather_season_shares(star: Star) -> DataFrame:
    """Return each product's revenue share by meteorological season (winter is Dec to Feb)."""
    totals = aggregate_sales(star, ["product_name", "weather_season"])
    share = money.safe_divide(
        "revenue", "sum(revenue) OVER (PARTITION BY product_name)"
    )
    return totals.withColumn("season_share", share).selectExpr(
        "product_name",
        "weather_season AS season",
        "revenue AS total_sales",
        "season_share",
    )


def monthly_revenue_change(star: Star, cross_year: bool = True) -> DataFrame:
    """Compare monthly revenue with the previous calendar month, per store and supplier.

    January is compared with December only if ``cross_year`` is set.
    """
    group_cols = ["store_id", "supplier_id"]
    totals = aggregate_sales(star, [*group_cols, "year", "month"], require=[DIM_STORE])
    partition_cols = group_cols if cross_year else [*group_cols, "year"]
    monthly_totals = totals.selectExpr("*", "year * 12L + month AS month_no")
    return with_period_change(
        monthly_totals, partition_cols, "month_no", "revenue"
    ).selectExpr(
        *group_cols,
        "year",
        "month",
        "revenue AS monthly_revenue",
        "previous AS previous_revenue",
        "change AS revenue_volatility",
    )


def revenue_volatility(star: Star, cross_year: bool = False) -> DataFrame:
    """Return the month-over-month revenue change in percent, per store and supplier."""
    key_cols = ["store_id", "supplier_id", "year", "month"]
    changes = monthly_revenue_change(star, cross_year)
    return sort_report(changes.select(*key_cols, "revenue_volatility"), key_cols)


def product_affinity(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` pairs of product names most often bought in the same order."""
    return top_name_pairs(Baskets.of(star.sales), star.products, k)


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up revenue by store, supplier and product, with subtotals before their detail rows."""
    report = sales_rollup(star, SUPPLY_CHAIN_COLUMNS).selectExpr(
        *SUPPLY_CHAIN_COLUMNS, "rolled_up", "revenue AS total_revenue"
    )
    return sort_report(report, [*SUPPLY_CHAIN_COLUMNS, "-rolled_up"])


def half_year_sales(star: Star) -> DataFrame:
    """Return revenue and quantity by product and half-year, across all years."""
    report = aggregate_sales(star, ["product_name", "half_year"]).selectExpr(
        "product_name", "half_year", "revenue AS total_revenue", "total_quantity"
    )
    return sort_report(report, ["product_name", "half_year"])


def daily_sales_spikes(star: Star, factor: float = 2) -> DataFrame:
    """Flag days when a product's revenue exceeds ``factor`` times its average per selling day."""
    names = ProductNames(star.products, star.sales)
    tasks = task_count(star.sales)
    keyed_star = star.with_table(FACT_SALES, names.keyed(star.sales))
    daily_totals = aggregate_sales(keyed_star, [*NAME_KEY, "full_date"], tasks=tasks)
    daily_stats = with_group_average(
        repartition_by_key(daily_totals, tasks, *NAME_KEY), NAME_KEY, "revenue"
    )
    is_spike = money.exceeds_mean("revenue", "group_total", "group_rows", factor)
    # The daily rows are already partitioned and sorted by the join key, so only the names shuffle.
    return daily_stats.join(names.table.hint("merge"), list(NAME_KEY)).select(
        "product_name",
        "full_date",
        col("revenue").alias("daily_total"),
        col("group_average").alias("daily_avg"),
        when(is_spike, "Outlier").otherwise("Normal").alias("spike_flag"),
    )


def store_quarterly_sales(star: Star) -> DataFrame:
    """Return revenue by store name and quarter, across all years."""
    totals = aggregate_sales(star, ["store_name", "quarter"])
    report = totals.selectExpr(
        "store_name", "quarter", "revenue AS total_quarterly_sales"
    )
    return sort_report(report, ["store_name", "quarter"])
