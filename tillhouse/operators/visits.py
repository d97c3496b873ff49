"""Sessionize each customer's sales into visits, using an inactivity timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import lookup

MAX_PAUSE_MINUTES = 30


def time_slot(timestamp_col: str) -> Column:
    """Return the index of the ``MAX_PAUSE_MINUTES``-wide time bucket containing a timestamp.

    A customer's sales in the same bucket always belong to the same visit, and a visit has at least
    one sale in every bucket it spans.
    """
    elapsed_expr = f"{timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00'"
    return expr(f"({elapsed_expr}) DIV INTERVAL {MAX_PAUSE_MINUTES} MINUTES")


def customer_visits(sales_df: DataFrame) -> DataFrame:
    """Return one row per visit: start and end time, sale, order and store counts, and revenue.

    Sales are pre-aggregated into time buckets before gap detection to limit skew. Even a walk-in
    account with a third of all sales adds at most 48 rows per day to its window partition.
    """
    bucketed_df = sales_df.withColumn("slot", time_slot("order_ts"))
    bounds_df = bucketed_df.groupBy("customer_id", "slot").agg(
        expr("min(order_ts) AS earliest"), expr("max(order_ts) AS latest")
    )
    window = "OVER (PARTITION BY customer_id ORDER BY slot)"
    is_same_visit = (
        f"earliest - lag(latest) {window} <= INTERVAL {MAX_PAUSE_MINUTES} MINUTES"
    )
    visit_starts_df = bounds_df.selectExpr(
        "*", f"IF({is_same_visit}, NULL, earliest) AS opening"
    ).selectExpr("customer_id", "slot", f"max(opening) {window} AS visit_start")
    return (
        lookup(bucketed_df, visit_starts_df, ["customer_id", "slot"], "inner")
        .groupBy("customer_id", "visit_start")
        .agg(
            expr("max(order_ts) AS visit_end"),
            expr("count(*) AS sale_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr("count(DISTINCT store_id) AS store_count"),
            expr("sum(sale) AS revenue"),
        )
    )
