"""Clean and cast raw string tables. The order line transformations also support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillhouse.functions import calendar, money, text
from tillhouse.operators.keys import first_per_key
from tillhouse.schemas import TRANSACTION_FIELDS

# An order timestamp starts with month/day/year hour:minute; trailing text is ignored.
_ORDER_TIME_PATTERN = (
    rf"^{text.PADDING_PATTERN}*+(\d{{1,4}}/\d{{1,4}}/\d{{1,4}} ++\d{{1,4}}:\d{{1,4}})"
)
_TIME_PART_EXPRS = {
    "given_month": "substring_index(given_time, '/', 1)",
    "given_day": "substring_index(substring_index(given_time, '/', 2), '/', -1)",
    "given_year": "substring_index(substring_index(given_time, '/', -1), ' ', 1)",
    "given_hour": "substring_index(substring_index(given_time, ':', 1), ' ', -1)",
    "given_minute": "substring_index(given_time, ':', -1)",
}
_LENIENT_TIMESTAMP_SQL = """
    CAST(add_months(make_date(given_year, 1, 1), given_month - 1) AS timestamp_ntz)
    + make_dt_interval(given_day - 1, given_hour, given_minute)"""
_NO_ROLLOVER_SQL = """
    month(rolled_time) = given_month AND day(rolled_time) = given_day
    AND given_hour < 24 AND given_minute < 60"""
# SQL that formats each typed order line field as its canonical string.
_CANONICAL_TEXT_SQL = {name: f"string({name})" for name in TRANSACTION_FIELDS} | {
    "order_date": """concat(month(order_ts), '/', day(order_ts), '/', year(order_ts), ' ',
                            hour(order_ts), ':', lpad(minute(order_ts), 2, '0'))"""
}


def clean_prices(products: DataFrame) -> DataFrame:
    return products.withColumn("product_price", text.price("product_price"))


def clean_store_ids(products: DataFrame) -> DataFrame:
    return products.withColumn("store_id", text.store_id("store_id"))


def clean_products(master_df: DataFrame) -> DataFrame:
    """Cast product fields and keep the first row per integer id by ``row_no``, even if invalid."""
    typed_df = clean_store_ids(clean_prices(master_df)).withColumn(
        "supplier_id", text.integer("supplier_id")
    )
    return _deduplicate_master(typed_df, "product_id")


def clean_customers(master_df: DataFrame) -> DataFrame:
    """Trim ``gender`` and keep the first row per integer customer id by ``row_no``."""
    return _deduplicate_master(
        master_df.withColumn("gender", text.trimmed("gender")), "customer_id"
    )


def _deduplicate_master(master_df: DataFrame, key: str) -> DataFrame:
    keyed_df = master_df.withColumn(key, text.integer(key)).filter(f"{key} IS NOT NULL")
    return first_per_key(keyed_df, [key], "row_no", count_as="master_rows").drop(
        "row_no"
    )


def flag_malformed(lines: DataFrame) -> DataFrame:
    """Add ``malformed``, true if the raw line is missing its last field, ``customer_id``."""
    return lines.withColumn("malformed", expr("coalesce(customer_id, '') = ''"))


def cast_types(lines: DataFrame) -> DataFrame:
    """Cast ids and quantity to integers (null if unparseable), keeping the strings in ``raw``."""
    return lines.withColumns(
        {
            "raw": expr(f"struct({', '.join(TRANSACTION_FIELDS)})"),
            "order_id": text.integer("order_id"),
            "product_id": text.integer("product_id"),
            "quantity": text.integer("quantity", "int"),
            "customer_id": text.integer("customer_id"),
        }
    )


def compact_raw_text(typed_df: DataFrame) -> DataFrame:
    """Reduce shuffle size by keeping only raw strings that can't be rebuilt from typed values.

    Expects order lines with types cast and order dates parsed.
    """
    noncanonical_cols = {
        f"{name}_text": expr(f"IF(raw.{name} = {canonical_sql}, NULL, raw.{name})")
        for name, canonical_sql in _CANONICAL_TEXT_SQL.items()
    }
    return typed_df.withColumns(noncanonical_cols).drop("raw", "order_date")


def restore_raw_text(compacted_df: DataFrame) -> DataFrame:
    """Reverse `compact_raw_text`, restoring ``raw`` and ``order_date`` exactly as ingested."""
    raw_cols = {
        name: expr(f"coalesce({name}_text, {canonical_sql})").alias(name)
        for name, canonical_sql in _CANONICAL_TEXT_SQL.items()
    }
    restored_cols = {
        "raw": struct(*raw_cols.values()),
        "order_date": raw_cols["order_date"],
    }
    return compacted_df.withColumns(restored_cols).drop(
        *(f"{name}_text" for name in raw_cols)
    )


def parse_order_dates(
    lines: DataFrame, lenient: bool = True, name: str = "order_ts"
) -> DataFrame:
    """Parse ``order_date`` into the timestamp column ``name``, or null if it is unparseable.

    In lenient mode, out-of-range parts roll over, so 30 February falls in March. In strict mode,
    they produce null. Only years 1 to 9999 are valid.
    """
    is_valid_sql = "year(rolled_time) BETWEEN 1 AND 9999"
    if not lenient:
        is_valid_sql += f" AND {_NO_ROLLOVER_SQL}"
    extract_time_sql = (
        f"nullif(regexp_extract(order_date, r'{_ORDER_TIME_PATTERN}', 1), '')"
    )
    return (
        lines.selectExpr("*", f"{extract_time_sql} AS given_time")
        .selectExpr(
            "*",
            *(
                f"int({part_sql}) AS {part}"
                for part, part_sql in _TIME_PART_EXPRS.items()
            ),
        )
        .selectExpr("*", f"{_LENIENT_TIMESTAMP_SQL} AS rolled_time")
        .selectExpr(*lines.columns, f"IF({is_valid_sql}, rolled_time, NULL) AS {name}")
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the ``day``, ``month``, ``quarter`` and ``year`` of ``full_date``."""
    date_parts = ("day", "month", "quarter", "year")
    return df.selectExpr("*", *(f"{part}(full_date) AS {part}" for part in date_parts))


def with_season(
    df: DataFrame, scheme: str = "quarter", name: str = "season"
) -> DataFrame:
    """Add the season of ``month``, using the ``quarter`` or ``meteorological`` scheme."""
    return df.withColumn(name, calendar.season("month", scheme))


def with_weekday_indicator(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_indicator", calendar.weekday_indicator("full_date"))


def with_half_year(df: DataFrame) -> DataFrame:
    return df.withColumn("half_year", calendar.half_year("month"))


def with_sale_amount(lines: DataFrame) -> DataFrame:
    """Add ``sale``: quantity times ``product_price``, null where it can't be computed."""
    return lines.withColumn("sale", money.line_amount("quantity", "product_price"))
