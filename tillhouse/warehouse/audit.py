"""Data quality checks for the star schema, mainly key constraints that files don't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, struct

from tillhouse.operators.joins import lookup
from tillhouse.operators.olap import star_join
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_DATE, DIMENSIONS, FACT_SALES, STAR_TABLES, Layout
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize


def check_primary_keys(
    star: Star, table_names: Mapping[Layout, str] | None = None
) -> DataFrame:
    """Return duplicate or partly null primary keys. ``distinct_rows`` is 1 for exact duplicates.

    ``table_names`` overrides the table names reported in the result.
    """

    def find_violations(spec: Layout) -> DataFrame:
        # Shuffle only the keys to find violations. Wrapping them in a struct makes the join null-safe.
        table = star[spec]
        key = struct(*spec.key).alias("key")
        is_invalid = " OR ".join(
            ["count > 1", *(f"{column} IS NULL" for column in spec.key)]
        )
        invalid_keys = materialize(
            table.groupBy(*spec.key).count().filter(is_invalid).select(key)
        )
        invalid_rows = lookup(
            table.select(key, *spec.attributes), invalid_keys, "key", "left_semi"
        )
        key_counts = invalid_rows.groupBy("key").agg(
            expr("count(*) AS row_count"),
            count_distinct(struct(*spec.attributes)).alias("distinct_rows"),
        )
        return key_counts.selectExpr(
            f"'{table_names[spec] if table_names else spec.name}' AS table_name",
            f"key.{spec.key[0]} AS key_id",
            f"bigint({'key.product_id' if spec is FACT_SALES else 'NULL'}) AS key_product_id",
            "row_count",
            "distinct_rows",
        )

    return reduce(
        DataFrame.union,
        map_concurrently(star.sales.sparkSession, find_violations, STAR_TABLES),
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """Each id that facts name and its dimension lacks, with the rows and revenue it affects."""
    keys = {dimension: dimension.key[0] for dimension in DIMENSIONS}
    # Unpivot the five foreign keys to aggregate them all in a single scan.
    stack_args = ", ".join(f"'{key}', {key}" for key in keys.values())
    referenced_ids = (
        star.sales.selectExpr(
            f"stack({len(keys)}, {stack_args}) AS (column_name, id)", "total_sale"
        )
        .filter("id IS NOT NULL")
        .groupBy("column_name", "id")
        .agg(expr("count(*) AS fact_rows"), expr("sum(total_sale) AS revenue"))
    )
    dimension_ids = (
        star[dimension].selectExpr(
            f"'{key}' AS column_name", f"{key} AS id", "true AS known"
        )
        for dimension, key in keys.items()
    )
    joined = referenced_ids.join(
        reduce(DataFrame.union, dimension_ids), ["column_name", "id"], "left"
    )
    return joined.filter("known IS NULL").selectExpr(
        "column_name", "id AS missing_id", "fact_rows", "revenue"
    )


def check_orders(star: Star) -> DataFrame:
    """Return orders whose fact rows have inconsistent dates or customers, or a wrong amount.

    Dates are compared by calendar day, not by id. A mix of null and non-null customers is inconsistent.
    """
    orders = star_join(star, [DIM_DATE], optional=[DIM_DATE]).groupBy("transaction_id")
    order_checks = orders.agg(
        expr("count(*) AS fact_rows"),
        expr("NOT min(full_date) <=> max(full_date) AS dates_differ"),
        expr("""NOT min(customer_id) <=> max(customer_id)
               OR count(customer_id) BETWEEN 1 AND count(*) - 1 AS customers_differ"""),
        expr("count_if(total_sale <> quantity * price) AS miscalculated_rows"),
        expr("sum(total_sale) AS revenue"),
    )
    return order_checks.filter(
        "dates_differ OR customers_differ OR miscalculated_rows > 0"
    )


def yearly_totals(star: Star) -> DataFrame:
    """Return fact rows, orders, quantity and revenue by year. Undated facts get a null year."""
    by_year = star_join(star, [DIM_DATE], optional=[DIM_DATE]).groupBy("year")
    return by_year.agg(
        expr("count(*) AS fact_rows"),
        expr("count(DISTINCT transaction_id) AS transactions"),
        expr("sum(quantity) AS total_quantity"),
        expr("sum(total_sale) AS revenue"),
    )
