"""Register the star schema in the Spark catalog for SQL access.

Warehouse tables are exposed as views that follow the commit markers. The views include every
committed load, whichever process wrote it, and never expose uncommitted data.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.reports import store_quarterly_sales
from tillhouse.operators.star import Star
from tillhouse.schemas import (
    DIM_DATE,
    DIM_STORE,
    FACT_SALES,
    REVENUE_TYPE,
    STAR_TABLES,
    Layout,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.files import Location
from tillhouse.warehouse.publish import claim_output_folder, archive_output
from tillhouse.warehouse.store import Warehouse


def create_warehouse(
    spark: SparkSession, database: str, location: str, reset: bool = False
) -> Warehouse:
    """Create a warehouse with six empty tables in ``location``, and a database of views over them.

    The database also gets the view ``store_quarterly_sales``. ``reset`` first drops any database of
    that name and archives any existing warehouse with `archive_output`; no data is deleted.
    """
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    root = Location(spark, location)
    if reset:
        archive_output(root)
        _drop_database(spark, database)
    claim_output_folder(root)
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {_to_sql_literal(root / '_database')}"
    )
    warehouse = Warehouse(spark, location)

    def create_table_and_view(spec: Layout) -> None:
        warehouse[spec].declare()
        spark.sql(f"CREATE VIEW {database}.{spec.name} AS {warehouse[spec].live_sql()}")

    map_concurrently(spark, create_table_and_view, STAR_TABLES)
    define_quarterly_view(warehouse, f"{database}.store_quarterly_sales")
    return warehouse


def _drop_database(spark: SparkSession, database: str) -> None:
    """Drop the warehouse's views and database. Fails if the database contains other tables."""
    for name in ("store_quarterly_sales", *(spec.name for spec in STAR_TABLES)):
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
    spark.sql(f"DROP DATABASE IF EXISTS {database}")


def _to_sql_literal(location: Location) -> str:
    escaped = location.qualified().replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def define_quarterly_view(warehouse: Warehouse, name: str) -> None:
    """Create a live view of revenue by store and quarter, permanent if ``name`` is qualified."""
    tables = [warehouse[spec] for spec in (FACT_SALES, DIM_STORE, DIM_DATE)]
    map_concurrently(warehouse.spark, lambda table: table.declare(), tables)
    facts_sql, stores_sql, dates_sql = (table.live_sql() for table in tables)
    warehouse.spark.sql(
        f"""CREATE OR REPLACE {"VIEW" if "." in name else "TEMPORARY VIEW"} {name} AS
            SELECT store_name, cal_quarter AS quarter,
                CAST(sum(revenue) AS {REVENUE_TYPE}) AS total_quarterly_sales
            FROM (SELECT store_id, date_id, sum(total_sale) AS revenue FROM ({facts_sql}) GROUP BY ALL)
            JOIN ({stores_sql}) USING (store_id) JOIN ({dates_sql}) USING (date_id)
            GROUP BY ALL ORDER BY store_name, quarter"""
    )


def register_views(star: Star) -> None:
    """Let this session's SQL name one state of the six tables and ``store_quarterly_sales``."""
    for spec in STAR_TABLES:
        star[spec].createOrReplaceTempView(spec.name)
    store_quarterly_sales(star).createOrReplaceTempView("store_quarterly_sales")


def read_catalog_star(spark: SparkSession, database: str) -> Star:
    return Star(lambda spec: spark.table(f"{database}.{spec.name}"))


def describe_columns(star: Star) -> DataFrame:
    """Return the position, data type, row count and non-null count of each star schema column."""

    def profile_table(spec: Layout) -> DataFrame:
        table = star[spec].drop("sale_year")
        column_stats = ", ".join(
            f"""struct('{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
                       count(*) AS row_count, count({name}) AS filled_count)"""
            for position, (name, dtype) in enumerate(table.dtypes, start=1)
        )
        profile = table.selectExpr(f"array({column_stats}) AS profile")
        return profile.selectExpr(f"'{spec.name}' AS table_name", "inline(profile)")

    return reduce(DataFrame.union, map(profile_table, STAR_TABLES))
