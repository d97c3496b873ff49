"""Approximate aggregations using fixed-size, mergeable sketches that tasks build independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillhouse.operators.olap import aggregate_sales
from tillhouse.operators.pairs import basket_pairs
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

# 2^16 HyperLogLog registers: at most 64 KB per sketch, for a standard error of 0.4%.
REGISTER_BITS = 16


def customer_sketches(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of non-null customer ids per group, with their row count."""
    grouped = sales.filter("customer_id IS NOT NULL").groupBy(*group_cols)
    return grouped.agg(
        expr("count(*) AS fact_rows"),
        hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"),
    )


def distinct_customers(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct ``customers`` over a cube of ``group_cols`` by merging sketches."""
    return sketches.cube(*group_cols).agg(
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def store_customer_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for every pair of stores.

    Only the per-store sketches are joined, never the customer rows.
    """
    store_sketches = customer_sketches(sales, ["store_id"]).selectExpr(
        "0 AS chain", "store_id", "sketch", "hll_sketch_estimate(sketch) AS customers"
    )
    pairs = basket_pairs(
        materialize(store_sketches), ["chain"], "store_id", tile_items=64
    ).withColumn(
        "either_customers", hll_sketch_estimate(hll_union("sketch1", "sketch2"))
    )
    intersection = "least(customers1 + customers2 - either_customers, either_customers)"
    return pairs.selectExpr(
        "store_id1 AS store1_id",
        "store_id2 AS store2_id",
        "either_customers",
        f"greatest({intersection}, 0) AS shared_customers",
    )


def order_value_quantiles(
    star: Star,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate order value percentiles per quarter, within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    orders = aggregate_sales(star, ["year", "quarter", "transaction_id"])
    quarterly_stats = orders.groupBy("year", "quarter").agg(
        expr("count(*) AS order_count"),
        percentile_approx("revenue", fractions, int(1 / rank_error)).alias(
            "order_value"
        ),
    )
    exploded = quarterly_stats.withColumn("percentile", lit(list(percentiles))).select(
        "year",
        "quarter",
        "order_count",
        inline(arrays_zip("percentile", "order_value")),
    )
    return exploded.select(
        "year", "quarter", "percentile", "order_count", "order_value"
    )
