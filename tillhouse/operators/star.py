"""The star schema as six DataFrames, and the transformations that build it from accepted lines.

Dimension rows are deduplicated on ids before names are joined in. This avoids shuffling text
columns for every order line, and even a hot product key is joined to the master data only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import calendar
from tillhouse.operators import cleanse
from tillhouse.operators.enrich import MasterData
from tillhouse.operators.keys import drop_repeats, first_per_key
from tillhouse.operators.sizing import is_tiny
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    STAR_TABLES,
    Layout,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

_CALENDAR_PARTS = ("day", "month", "quarter", "year")


class Star:
    """The fact table and its five dimensions. Each is opened on first access and then reused."""

    def __init__(self, open_table: Callable[[Layout], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, spec: Layout) -> DataFrame:
        return self._open_table(spec)

    def with_table(self, spec: Layout, rows: DataFrame) -> Star:
        """Return a copy of this star schema with one table replaced by ``rows``."""
        return Star(lambda requested: rows if requested is spec else self[requested])

    def snapshot(self) -> Star:
        """Eagerly materialize all six tables so that repeated reads don't recompute them."""
        spark = self.sales.sparkSession
        tables = map_concurrently(
            spark, materialize, (self[spec] for spec in STAR_TABLES)
        )
        return Star(dict(zip(STAR_TABLES, tables)).__getitem__)

    @property
    def sales(self) -> DataFrame:
        return self[FACT_SALES]

    @property
    def products(self) -> DataFrame:
        return self[DIM_PRODUCT]

    @cached_property
    def calendar(self) -> DataFrame:
        """The reporting date dimension: no ``cal_`` prefixes, plus half year and weather season."""
        dates_df = self[DIM_DATE].withColumnsRenamed(
            {f"cal_{part}": part for part in _CALENDAR_PARTS}
        )
        half_year_df = cleanse.with_half_year(dates_df)
        return cleanse.with_season(half_year_df, "meteorological", "weather_season")

    def attributes(self, dimension: Layout) -> DataFrame:
        """Return a dimension with the column names used in reports."""
        return self.calendar if dimension is DIM_DATE else self[dimension]


def dim_customer(accepted_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the customer dimension. Buyers missing from the master get a null name and gender."""
    customer_ids_df = accepted_df.select("customer_id").distinct()
    return customer_ids_df.join(customers, "customer_id", "left").selectExpr(
        *DIM_CUSTOMER.columns
    )


def dim_product(accepted_df: DataFrame, products: DataFrame) -> DataFrame:
    product_ids_df = accepted_df.select("product_id").distinct()
    return product_ids_df.join(products, "product_id").selectExpr(*DIM_PRODUCT.columns)


def dim_store(accepted_df: DataFrame, products: DataFrame) -> DataFrame:
    """Build the store dimension.

    Each store's name comes from the product master record for its earliest order line.
    """
    return _build_dimension_from_first_product(DIM_STORE, accepted_df, products)


def dim_supplier(accepted_df: DataFrame, products: DataFrame) -> DataFrame:
    """Build the supplier dimension.

    Each supplier's name comes from the product master record for its earliest order line.
    """
    return _build_dimension_from_first_product(DIM_SUPPLIER, accepted_df, products)


def _build_dimension_from_first_product(
    spec: Layout, accepted_df: DataFrame, products: DataFrame
) -> DataFrame:
    lines_df = accepted_df.selectExpr(*spec.key, "product_id", "arrival_no")
    first_product_df = first_per_key(lines_df, spec.key, "arrival_no").select(
        "product_id"
    )
    return first_product_df.join(products, "product_id").selectExpr(*spec.columns)


def dim_date(accepted_df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order dates, keyed by yyyymmdd."""
    dates_df = accepted_df.selectExpr("date(order_ts) AS full_date").distinct()
    calendar_df = cleanse.with_weekday_indicator(
        cleanse.with_season(cleanse.with_calendar(dates_df))
    )
    return (
        calendar_df.withColumn("date_id", calendar.date_id("full_date"))
        .withColumnsRenamed({part: f"cal_{part}" for part in _CALENDAR_PARTS})
        .selectExpr(*DIM_DATE.columns)
    )


def fact_sales(
    accepted_df: DataFrame, key: Sequence[str] = FACT_SALES.key
) -> DataFrame:
    """Build the fact table, deduplicated on ``key``, keeping the first arrival and its price."""
    column_mapping = {
        "order_id": "transaction_id",
        "product_price": "price",
        "sale": "total_sale",
    }
    lines_df = (
        accepted_df.withColumnsRenamed(column_mapping)
        .withColumn("date_id", calendar.date_id("order_ts"))
        .selectExpr("arrival_no", *FACT_SALES.columns)
    )
    return drop_repeats(lines_df, key, "arrival_no").selectExpr(*FACT_SALES.columns)


def build_star(
    accepted_df: DataFrame,
    masters: MasterData,
    fact_key: Sequence[str] = FACT_SALES.key,
) -> Star:
    """Build a standalone star schema from the given accepted order lines."""

    @cache
    def get_first_lines() -> DataFrame:
        """Find each product's earliest line in a single scan shared by three dimensions."""
        id_cols = ("product_id", "store_id", "supplier_id")
        lines_df = accepted_df.select(*id_cols, "arrival_no")
        if is_tiny(lines_df):
            return lines_df
        return materialize(
            lines_df.groupBy(*id_cols).agg(expr("min(arrival_no) AS arrival_no"))
        )

    builders = {
        DIM_CUSTOMER: lambda: dim_customer(accepted_df, masters.customers),
        DIM_PRODUCT: lambda: dim_product(get_first_lines(), masters.products),
        DIM_STORE: lambda: dim_store(get_first_lines(), masters.products),
        DIM_SUPPLIER: lambda: dim_supplier(get_first_lines(), masters.products),
        DIM_DATE: lambda: dim_date(accepted_df),
        FACT_SALES: lambda: fact_sales(accepted_df, fact_key),
    }
    return Star(lambda spec: builders[spec]())
