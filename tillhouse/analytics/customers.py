"""Customer analytics: recency, frequency and monetary value (RFM), retention and purchase gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct, trunc

from tillhouse.operators.olap import dated_sales, sum_revenue
from tillhouse.operators.ranking import with_running_sums
from tillhouse.operators.star import Star
from tillhouse.schemas import REVENUE_TYPE
from tillhouse.sources.scratch import materialize

# Maps each score column to the expression it ranks by; higher values are better.
_RFM_SCORE_EXPRS = {
    "recency_score": "-recency_days",
    "frequency_score": "frequency",
    "monetary_score": "monetary",
}


def get_customer_purchases(star: Star) -> DataFrame:
    """Return the dated sales that have a non-null customer id."""
    return dated_sales(star).filter("customer_id IS NOT NULL")


def customer_profiles(star: Star) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` (distinct orders) and ``monetary`` per customer."""
    totals = materialize(
        get_customer_purchases(star)
        .groupBy("customer_id")
        .agg(
            F.expr("max(unix_date(full_date)) AS last_day"),
            F.expr("count(DISTINCT transaction_id) AS frequency"),
            F.expr("sum(total_sale) AS monetary"),
        )
    )
    latest_day = totals.agg(F.max("last_day")).first()[0] or 0
    recency = f"{latest_day} - last_day AS recency_days"
    return totals.selectExpr("customer_id", recency, "frequency", "monetary")


def customer_rfm(star: Star, bands: int = 5) -> DataFrame:
    """Score profiles from 1 to ``bands`` by the exact fraction of customers who rank lower.

    Ranks the distinct metric values instead of individual customers, which yields a small set of
    thresholds: the lower bound of each score.
    """
    profiles = customer_profiles(star)
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS {REVENUE_TYPE})"
        for name, expr in _RFM_SCORE_EXPRS.items()
    )
    unpivoted = profiles.selectExpr(
        f"stack({len(_RFM_SCORE_EXPRS)}, {stack_args}) AS (score_name, merit)"
    )
    value_counts = unpivoted.groupBy("score_name", "merit").count()
    ranked = with_running_sums(
        value_counts, ["merit"], {"up_to": "count"}, per=["score_name"]
    )
    score = F.expr(f"int(1 + {bands:d} * (up_to - count) DIV up_to_total) AS score")
    thresholds = ranked.groupBy("score_name", score).agg(F.min("merit").alias("lowest"))
    threshold_array = thresholds.agg(collect_list(struct("*"))).scalar()
    scores = (
        f"""array_max(filter(ladder, step -> step.score_name = '{name}'
                                         AND step.lowest <= {expr}).score) AS {name}"""
        for name, expr in _RFM_SCORE_EXPRS.items()
    )
    return profiles.withColumn("ladder", threshold_array).selectExpr(
        *profiles.columns, *scores
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    monthly_activity = (
        get_customer_purchases(star)
        .groupBy("customer_id", trunc("full_date", "month").alias("active_month"))
        .agg(F.sum("total_sale").alias("spent"))
        .selectExpr(
            "*", "min(active_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
    )
    months_since = """(year(active_month) - year(cohort_month)) * 12
                      + month(active_month) - month(cohort_month) AS months_since"""
    cohort_activity = monthly_activity.groupBy(
        "cohort_month", F.expr(months_since)
    ).agg(F.expr("count(*) AS active_customers"), sum_revenue("spent"))
    # Every customer is active in their first month, so a cohort's maximum count is its size.
    cohort_size = (
        "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return cohort_activity.selectExpr("*", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def customer_purchase_gaps(star: Star) -> DataFrame:
    """Compute the mean, median and maximum days between purchase dates per repeat customer."""
    previous_date = "lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date)"
    purchase_dates = (
        get_customer_purchases(star).select("customer_id", "full_date").distinct()
    )
    return (
        purchase_dates.selectExpr("*", f"datediff(full_date, {previous_date}) AS gap")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS shopping_days"),
            F.expr("min(full_date) AS first_date"),
            F.expr("max(full_date) AS last_date"),
            F.expr("avg(gap) AS mean_gap_days"),
            F.expr("median(gap) AS median_gap_days"),
            F.expr("max(gap) AS max_gap_days"),
        )
        .filter("shopping_days > 1")
    )
