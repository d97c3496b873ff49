"""Approximate aggregation and ML jobs, tested against error bounds instead of reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customer_models, forecast, recommendations, sketches
from tillhouse.operators.olap import dated_sales
from tillhouse.sources.scratch import folder_or_scratch
from tillhouse.warehouse.publish import publish
from tillhouse.warehouse.store import open_star


def approx_distinct_customers(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and year, and estimate all distinct counts from them."""
    group_cols = ["store_id", "year"]
    sketches_df = sketches.customer_sketches(
        dated_sales(open_star(spark, path)), group_cols
    )
    stored_df = publish(
        sketches_df, folder_or_scratch(spark, output, "sketches"), "customer_sketches"
    )
    return sketches.distinct_customers(stored_df, group_cols)


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value for each quarter."""
    return sketches.order_value_quantiles(open_star(spark, path))


def approx_store_customer_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of shared and combined customers for each pair of stores."""
    return sketches.store_customer_overlap(open_star(spark, path).sales)


def store_revenue_forecast(
    spark: SparkSession, path: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast each store's daily revenue over the horizon from its trend and seasonality."""
    return forecast.store_revenue_forecast(open_star(spark, path), horizon_days)


def repeat_purchase_model(
    spark: SparkSession, path: str, horizon_days: int = 180
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within the horizon."""
    return customer_models.repeat_purchase_model(open_star(spark, path), horizon_days)


def customer_segments(spark: SparkSession, path: str, segments: int = 5) -> DataFrame:
    """Cluster customers into segments with similar shopping behaviour."""
    return customer_models.customer_segments(open_star(spark, path), segments)


def customer_recommendations(
    spark: SparkSession, path: str, before_year: int = 2024, limit: int = 10
) -> DataFrame:
    """Recommend products each customer hasn't bought, training on sales before ``before_year``."""
    return recommendations.customer_recommendations(
        open_star(spark, path), before_year, limit
    )
