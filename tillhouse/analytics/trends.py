"""Revenue trends for stores and their suppliers.

Every window runs over daily, monthly or yearly aggregates, so its partition size is bounded by the
number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import money
from tillhouse.operators.joins import lookup
from tillhouse.operators.olap import previous_period, aggregate_sales
from tillhouse.operators.ranking import with_running_sums
from tillhouse.operators.star import Star
from tillhouse.schemas import REVENUE_TYPE
from tillhouse.sources.scratch import materialize


def store_year_over_year(star: Star) -> DataFrame:
    """Return each store's monthly revenue with its year-to-date total and year-over-year growth."""
    monthly_totals = aggregate_sales(star, ["store_id", "year", "month"]).repartition(
        "store_id"
    )
    year_to_date = "sum(revenue) OVER (PARTITION BY store_id, year ORDER BY month)"
    prior_year = previous_period("revenue", ["store_id", "month"], "year")
    return monthly_totals.select(
        "store_id",
        "year",
        "month",
        "revenue",
        expr(f"CAST({year_to_date} AS {REVENUE_TYPE}) AS year_to_date"),
        prior_year.alias("prior_year_revenue"),
    ).withColumn("growth_rate", money.percent_change("revenue", "prior_year_revenue"))


def store_moving_revenue(star: Star) -> DataFrame:
    """Return each store's daily revenue, with date gaps zero-filled, and rolling 7/28-day sums."""
    window_spec = "PARTITION BY store_id ORDER BY full_date"
    trading_days = aggregate_sales(star, ["store_id", "full_date"]).selectExpr(
        "*",
        f"coalesce(datediff(lead(full_date) OVER ({window_spec}), full_date), 1) AS days_to_next",
    )
    gap_filled = trading_days.selectExpr(
        "*", "explode(sequence(0, days_to_next - 1)) AS days_on"
    ).selectExpr(
        "store_id",
        "date_add(full_date, days_on) AS full_date",
        "IF(days_on = 0, revenue, 0) AS revenue",
    )
    rolling_sums = (
        f"CAST(sum(revenue) OVER ({window_spec} ROWS {days - 1} PRECEDING) AS {REVENUE_TYPE})"
        f" AS revenue_{days}d"
        for days in (7, 28)
    )
    return gap_filled.selectExpr("*", *rolling_sums)


def supplier_store_share(star: Star) -> DataFrame:
    """Return each supplier's revenue share, rank and prior-year rank per store and year.

    One store may have most of the suppliers, which would skew a window partitioned by store, so
    ranks come from running sums over the distinct revenues. Equal revenues share a rank.
    """
    store_year = ["store_id", "year"]
    totals = materialize(
        aggregate_sales(star, [*store_year, "supplier_id"]).select(
            *store_year, "supplier_id", "revenue"
        )
    )
    revenue_counts = totals.groupBy(*store_year, "revenue").agg(
        expr("count(*) AS tied"), expr("sum(revenue) AS tied_revenue")
    )
    running_sums = {"at_or_above": "tied", "store_revenue": "tied_revenue"}
    ranks = with_running_sums(
        revenue_counts, ["-revenue"], running_sums, per=store_year
    ).select(
        *store_year,
        "revenue",
        money.safe_divide("revenue", "store_revenue_total").alias("share"),
        expr("int(at_or_above - tied + 1) AS rank"),
    )
    return lookup(totals, ranks, [*store_year, "revenue"], "inner").select(
        *totals.columns,
        "share",
        "rank",
        previous_period("rank", ["store_id", "supplier_id"], "year").alias(
            "previous_rank"
        ),
    )


def volatility_summary(star: Star) -> DataFrame:
    """Return the mean and standard deviation of monthly revenue per store and supplier.

    Inactive months count as 0. No rows are generated for them: their contribution to the variance
    is derived from their count.
    """
    monthly_totals = aggregate_sales(star, ["store_id", "supplier_id", "year", "month"])
    stats = monthly_totals.groupBy("store_id", "supplier_id").agg(
        expr("max(year * 12 + month) - min(year * 12 + month) + 1 AS months"),
        expr("int(count(*)) AS active_months"),
        expr("double(sum(revenue)) AS total"),
        expr("var_pop(revenue) * count(*) AS squares_among_active"),
    )
    inactive_sum_squares = (
        "total * total * (months - active_months) / active_months / months"
    )
    stddev = (
        f"sqrt(try_divide(squares_among_active + {inactive_sum_squares}, months - 1))"
    )
    return stats.selectExpr(
        "store_id",
        "supplier_id",
        "months",
        "active_months",
        "total / months AS mean_revenue",
        f"{stddev} AS stddev_revenue",
    ).withColumn(
        "variation", expr("IF(mean_revenue > 0, stddev_revenue / mean_revenue, NULL)")
    )
