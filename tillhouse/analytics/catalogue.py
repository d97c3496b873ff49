"""Product and supplier reports: revenue, unsold products, prices, trends and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif

from tillhouse.functions import money, text
from tillhouse.operators import graph
from tillhouse.operators.joins import lookup
from tillhouse.operators.olap import (
    dated_sales,
    measure_aggregates,
    sum_revenue,
    aggregate_sales,
)
from tillhouse.operators.ranking import with_running_sums, sort_report
from tillhouse.operators.star import Star
from tillhouse.schemas import REVENUE_TYPE
from tillhouse.sources.scratch import materialize


def product_revenue_ranking(star: Star) -> DataFrame:
    """Rank products by revenue, with cumulative revenue and cumulative share of the total."""
    totals = aggregate_sales(star, ["product_id"]).join(star.products, "product_id")
    ranked = with_running_sums(
        totals.select("product_id", "product_name", "revenue"),
        ["-revenue", "product_id"],
        {"rank": "1", "earned": "revenue"},
    )
    report = ranked.select(
        "product_id",
        "product_name",
        "revenue",
        "rank",
        col("earned").cast(REVENUE_TYPE).alias("cumulative_revenue"),
        money.safe_divide("earned", "earned_total").alias("cumulative_share"),
    )
    return sort_report(report, ["rank"])


def unsold_products(star: Star, catalogue: DataFrame, year: int = 2024) -> DataFrame:
    """Return catalogue products with no sales in ``year``, with their last sale date before it."""
    sales = dated_sales(star).filter(f"quantity > 0 AND year(full_date) <= {year:d}")
    last_sales = sales.groupBy("product_id").agg(
        F.max("full_date").alias("last_sale_date")
    )
    return (
        catalogue.join(last_sales, "product_id", "left")
        .filter(f"last_sale_date IS NULL OR year(last_sale_date) < {year:d}")
        .select("product_id", "product_name", "store_id", "last_sale_date")
    )


def master_price_drift(star: Star, catalogue: DataFrame) -> DataFrame:
    """Find products whose stored price differs from the catalogue and revalue their sales."""
    stored_prices = star.products.selectExpr(
        "product_id", "product_price AS stored_price"
    )
    master_prices = catalogue.selectExpr("product_id", "product_price AS master_price")
    drifted = stored_prices.join(master_prices, "product_id").filter(
        "stored_price <> master_price"
    )
    revalued_expr = "CAST(coalesce(total_quantity, 0) AS decimal(19,0)) * master_price"
    return drifted.join(
        aggregate_sales(star, ["product_id"]), "product_id", "left"
    ).select(
        *drifted.columns,
        money.percent_change("master_price", "stored_price").alias("change_percent"),
        expr("coalesce(revenue, 0) AS booked_revenue"),
        expr(f"CAST({revalued_expr} AS {REVENUE_TYPE}) AS revalued_revenue"),
    )


def product_price_history(star: Star) -> DataFrame:
    """Group each product's selling days into constant-price periods, using each day's max price."""
    daily_sales = (
        dated_sales(star)
        .groupBy("product_id", "full_date")
        .agg(F.max("price").alias("price"), *measure_aggregates())
    )
    window = "OVER (PARTITION BY product_id ORDER BY full_date)"
    with_period_no = daily_sales.selectExpr(
        "*", f"NOT lag(price) {window} <=> price AS repriced"
    ).selectExpr("*", f"int(count_if(repriced) {window}) AS period_no")
    return with_period_no.groupBy("product_id", "period_no", "price").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.sum("total_quantity").alias("total_quantity"),
        sum_revenue("revenue"),
    )


def product_sales_trend(star: Star) -> DataFrame:
    """Fit each product's yearly trend in quarterly revenue by least squares.

    The model has one intercept per season (quarter of the year). A series runs from the product's
    first quarter to the last quarter in the fact table, and needs at least five quarters for a
    trend. The slope is a weighted sum to which quarters without sales contribute nothing, so no gap
    filling is needed. That sum is exact: a series that repeats yearly has a trend of 0.
    """
    period = expr("year(full_date) * 4 + quarter(full_date) AS period")
    by_quarter = dated_sales(star).groupBy("product_id", period)
    quarterly_totals = materialize(by_quarter.agg(sum_revenue("total_sale")))
    last_period = quarterly_totals.agg(F.max("period")).first()[0] or 0
    first_period_expr = "min(period) OVER (PARTITION BY product_id)"
    with_offsets = quarterly_totals.selectExpr(
        "*",
        f"{last_period} - {first_period_expr} + 1 AS quarters",
        # Offset, in half years, from the midpoint of the series' quarters in the same season.
        f"int((period - {first_period_expr}) DIV 4 - ({last_period} - period) DIV 4) AS half_years",
    )
    series_stats = with_offsets.groupBy("product_id", "quarters").agg(
        sum_revenue("revenue"),
        expr("double(sum(revenue * half_years)) / 2 AS covariation"),
    )
    # For m consecutive years, the sum of squared deviations from their mean is (m^3 - m) / 12.
    years_per_season = (f"((quarters + {season}) DIV 4)" for season in range(4))
    sum_of_squares = " + ".join(f"(pow({m}, 3) - {m}) / 12" for m in years_per_season)
    return series_stats.withColumn(
        "yearly_trend", money.safe_divide("covariation", sum_of_squares)
    ).selectExpr(
        *("product_id", "quarters", "revenue", "yearly_trend"),
        "IF(revenue > 0, yearly_trend * quarters / double(revenue) * 100, NULL) AS trend_percent",
    )


def supplier_identity_groups(
    raw_products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Group supplier IDs that are connected, directly or transitively, by shared names.

    Each ID is linked only to the lowest ID for each of its names. This gives the same connected
    components as linking every pair of IDs that share a name, with a linear number of edges.
    """
    product_suppliers = raw_products.select(
        text.integer("supplier_id").alias("supplier_id"), "supplier_name"
    )
    id_name_pairs = materialize(
        product_suppliers.unionByName(suppliers)
        .filter("supplier_id IS NOT NULL")
        .select(
            "supplier_id", nullif(text.trimmed("supplier_name"), lit("")).alias("name")
        )
        .distinct()
    )
    named_suppliers = id_name_pairs.filter("name IS NOT NULL")
    min_id_by_name = named_suppliers.groupBy("name").agg(
        F.min("supplier_id").alias("b")
    )
    edges = lookup(named_suppliers, min_id_by_name, "name", "inner").selectExpr(
        "supplier_id AS a", "b"
    )
    nodes = id_name_pairs.groupBy(col("supplier_id").alias("node")).agg(
        count("name").alias("name_count")
    )
    return graph.connected_components(nodes, edges.filter("a <> b")).selectExpr(
        "node AS supplier_id",
        "component AS group_id",
        "component_size AS group_size",
        "name_count",
    )
