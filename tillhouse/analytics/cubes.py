"""Denormalized and multi-level OLAP views of the star schema, for drill-down and slice-and-dice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import text
from tillhouse.operators.olap import (
    sum_revenue,
    aggregate_sales,
    star_join,
    rollup_aggregates,
)
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_CUSTOMER, FACT_SALES

GRAINS = ("year", "quarter", "month", "day")


def denormalize_sales(star: Star) -> DataFrame:
    """Join the sales facts to all five dimensions; only the customer dimension is optional."""
    star = star.with_table(FACT_SALES, ensure_parallelism(star.sales, *FACT_SALES.key))
    return star_join(star, optional=[DIM_CUSTOMER]).selectExpr(
        "transaction_id",
        *("customer_id", "customer_name", "gender"),
        *("product_id", "product_name"),
        *("store_id", "store_name"),
        *("supplier_id", "supplier_name"),
        *("full_date", "year", "quarter", "month", "season", "weekday_indicator"),
        *("quantity", "price", "total_sale"),
    )


def calendar_drilldown(star: Star) -> DataFrame:
    """Aggregate each store's sales and distinct orders by year, quarter, month and day.

    An order can span multiple days, so distinct order counts are not additive. Counting each order
    only on its first day in each period makes them additive, so only daily totals are rolled up.
    """
    daily_order_totals = aggregate_sales(star, ["store_id", "transaction_id", *GRAINS])
    window = (
        f"OVER (PARTITION BY store_id, transaction_id ORDER BY {', '.join(GRAINS)})"
    )
    grain_changed = [f"NOT lag({grain}) {window} <=> {grain}" for grain in GRAINS]
    flagged = daily_order_totals.selectExpr(
        "*",
        *(
            f"{' OR '.join(grain_changed[:n])} AS opens_{grain}"
            for n, grain in enumerate(GRAINS, 1)
        ),
    )
    daily_totals = flagged.groupBy("store_id", *GRAINS).agg(
        *rollup_aggregates(),
        *(expr(f"count_if(opens_{grain}) AS in_{grain}") for grain in GRAINS),
    )

    # Unpivot each day into four rows, one per grain.
    stack_args = ", ".join(
        ", ".join(
            [f"'{grain}'", *GRAINS[:n], *["NULL"] * (len(GRAINS) - n), f"in_{grain}"]
        )
        for n, grain in enumerate(GRAINS, 1)
    )
    unpivoted = daily_totals.selectExpr(
        f"* EXCEPT ({', '.join(GRAINS)})",
        f"stack({len(GRAINS)}, {stack_args}) AS (grain, {', '.join(GRAINS)}, orders)",
    )
    return unpivoted.groupBy("store_id", "grain", *GRAINS).agg(
        *rollup_aggregates(), expr("sum(orders) AS transactions")
    )


def gender_sales_cube(star: Star) -> DataFrame:
    """Aggregate sales and distinct customers by store, season and gender, with all subtotals.

    ``totalled`` is the grouping ID bitmask: 4 if store is rolled up, 2 for season and 1 for gender.
    As in `calendar_drilldown`, each customer is counted only on their first row in each group, so
    the cube runs on pre-aggregated totals. Each customer has one gender, so counts are already
    additive across genders.
    """
    dimensions = ("store_id", "season", "gender")
    genders = star[DIM_CUSTOMER].select(
        "customer_id", text.trimmed("gender").alias("gender")
    )
    customer_sales = aggregate_sales(
        star, ["store_id", "season", "customer_id"]
    ).repartition("customer_id")
    flagged = customer_sales.join(genders, "customer_id", "left").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY customer_id ORDER BY store_id, season) = 1 AS in_all",
        "row_number() OVER (PARTITION BY customer_id, store_id ORDER BY season) = 1 AS in_store",
        "row_number() OVER (PARTITION BY customer_id, season ORDER BY store_id) = 1 AS in_season",
        "true AS in_cell",
    )
    first_occurrence_counts = (
        expr(f"count_if({flag} AND customer_id IS NOT NULL) AS {flag}")
        for flag in ("in_all", "in_store", "in_season", "in_cell")
    )
    cell_totals = flagged.groupBy(*dimensions).agg(
        *rollup_aggregates(), *first_occurrence_counts
    )
    customer_count_expr = """
        CASE 2 * grouping(store_id) + grouping(season)
            WHEN 0 THEN sum(in_cell) WHEN 1 THEN sum(in_store) WHEN 2 THEN sum(in_season)
            ELSE sum(in_all) END AS customers"""
    return cell_totals.cube(*dimensions).agg(
        expr("int(grouping_id()) AS totalled"),
        sum_revenue("revenue"),
        expr("sum(total_quantity) AS total_quantity"),
        expr(customer_count_expr),
    )
