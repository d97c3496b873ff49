"""Data quality profiling of the raw feed: dates, invalid values, duplicates and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, month, year

from tillhouse.functions import calendar
from tillhouse.operators import cleanse
from tillhouse.operators.enrich import SALE_KEY, MasterData, deduplicate_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import first_per_key
from tillhouse.schemas import REVENUE_TYPE, TRANSACTION_FIELDS
from tillhouse.sources.scratch import materialize


def order_calendar(lines: DataFrame) -> DataFrame:
    """Parse each line's order time in lenient and strict mode, and add calendar attributes."""
    lenient_df = cleanse.parse_order_dates(lines.select("arrival_no", "order_date"))
    parsed_df = cleanse.parse_order_dates(lenient_df, lenient=False, name="strict_ts")
    dated_df = parsed_df.selectExpr(
        "* EXCEPT (order_date)", "date(order_ts) AS full_date"
    )
    calendar_df = cleanse.with_season(cleanse.with_calendar(dated_df))
    return cleanse.with_half_year(cleanse.with_weekday_indicator(calendar_df))


def duplicate_conflicts(accepted: DataFrame) -> DataFrame:
    """Return the duplicate lines that a load drops, and how each differs from the retained line."""
    compare_cols = ["arrival_no", "quantity", "customer_id", "order_ts", "sale"]
    lines = materialize(accepted.select(*SALE_KEY, *compare_cols))
    duplicated = first_per_key(lines, SALE_KEY, "arrival_no", count_as="sent").filter(
        "sent > 1"
    )
    retained = materialize(
        duplicated.selectExpr(
            *SALE_KEY, *(f"{name} AS kept_{name}" for name in compare_cols)
        )
    )
    dropped = lookup(lines, retained, SALE_KEY, "inner").filter(
        "arrival_no > kept_arrival_no"
    )
    return dropped.selectExpr(
        "arrival_no",
        "kept_arrival_no",
        *SALE_KEY,
        "quantity <> kept_quantity AS quantity_differs",
        "customer_id <> kept_customer_id AS customer_differs",
        "order_ts <> kept_order_ts AS time_differs",
        f"CAST(sale - kept_sale AS {REVENUE_TYPE}) AS amount_difference",
    )


def late_sales_restatement(accepted: DataFrame) -> DataFrame:
    """Report the revenue received after month end and the maximum delay, per store and month."""
    sales = deduplicate_sales(
        accepted, "store_id", "order_ts", "received_at", "sale"
    ).select(
        "*",
        expr("date(received_at) > last_day(date(order_ts)) AS late"),
        calendar.minutes_between("order_ts", "received_at").alias("delay_minutes"),
    )
    month_cols = (year("order_ts").alias("year"), month("order_ts").alias("month"))
    return sales.groupBy("store_id", *month_cols).agg(
        expr("count(*) AS sale_count"),
        expr("count_if(late) AS late_count"),
        expr("sum(IF(late, 0, sale)) AS on_time_revenue"),
        expr("sum(IF(late, sale, 0)) AS late_revenue"),
        expr("max(delay_minutes) AS max_delay_minutes"),
    )


def ignored_lines_per_order(accepted: DataFrame) -> DataFrame:
    """Count the lines of each order that a fact table at order grain drops."""
    orders = accepted.groupBy(col("order_id").alias("transaction_id"))
    return orders.agg(expr("count(*) - 1 AS ignored_lines"))


def field_quality_counts(lines: DataFrame) -> DataFrame:
    """Count ``missing``, ``unreadable`` and ``untidy`` values per month received and field.

    A reject reason records only a line's first error, whereas this counts all of them. An untidy
    value loads only because parsing is lenient: a padded number, a number with leading zeros, or
    a date that rolls over.
    """
    lenient_df = cleanse.parse_order_dates(cleanse.cast_types(lines))
    typed_df = cleanse.parse_order_dates(lenient_df, lenient=False, name="strict_ts")
    # Map each field to its parsed column and a predicate for whether its raw text is canonical.
    field_checks = {
        name: (name, f"raw.{name} = string({name})") for name in TRANSACTION_FIELDS
    }
    field_checks["order_date"] = ("order_ts", "strict_ts IS NOT NULL")
    stack_args = ", ".join(
        f"""'{name}', CASE WHEN coalesce(raw.{name}, '') = '' THEN 'missing'
                           WHEN {parsed_col} IS NULL THEN 'unreadable'
                           WHEN NOT {is_canonical} THEN 'untidy' END"""
        for name, (parsed_col, is_canonical) in field_checks.items()
    )
    field_states = typed_df.selectExpr(
        "trunc(date(received_at), 'month') AS received_month",
        f"stack({len(field_checks)}, {stack_args}) AS (field, state)",
    )
    issue_types = ("missing", "unreadable", "untidy")
    return field_states.groupBy("received_month", "field").agg(
        expr("count(*) AS line_count"),
        *(expr(f"count_if(state = '{issue}') AS {issue}") for issue in issue_types),
    )


def master_data_gaps(lines: DataFrame, masters: MasterData) -> DataFrame:
    """Return the feed's product and customer ids missing from master data, with line counts."""
    typed_df = cleanse.cast_types(lines)

    def find_missing_ids(key: str, master: DataFrame) -> DataFrame:
        grouped = typed_df.filter(f"{key} IS NOT NULL").groupBy(key)
        key_stats = grouped.agg(
            expr("count(*) AS line_count"),
            expr("min(received_at) AS first_received"),
            expr("max(received_at) AS last_received"),
        )
        # Avoid an anti join: Spark may push it below the aggregation, where hot keys cause skew.
        joined = key_stats.join(master.selectExpr(key, "true AS known"), key, "left")
        return joined.filter("known IS NULL").selectExpr(
            f"'{key}' AS column_name", f"{key} AS missing_id", *key_stats.columns[1:]
        )

    return find_missing_ids("product_id", masters.products).union(
        find_missing_ids("customer_id", masters.customers)
    )
