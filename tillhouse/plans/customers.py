"""Customer behaviour analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers
from tillhouse.warehouse.store import open_star


def customer_rfm(spark: SparkSession, path: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.customer_rfm(open_star(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Compute customer retention and revenue for each cohort, by month of first purchase."""
    return customers.customer_cohort_retention(open_star(spark, path))


def customer_purchase_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Compute the mean, median and maximum days between purchase dates per repeat customer."""
    return customers.customer_purchase_gaps(open_star(spark, path))
