"""Batch jobs that create, load, merge into and audit a warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.analytics import feed, reports
from tillhouse.operators import enrich, star
from tillhouse.plans.inputs import (
    read_accepted_lines,
    restore_delivered_files,
    read_delivered_products,
)
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    REJECTS,
    Layout,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_files, jdbc
from tillhouse.sources.dataset import EXPORT_NAMES, Dataset
from tillhouse.sources.scratch import folder_or_scratch, materialize, scratch_scope
from tillhouse.sources.table import new_label
from tillhouse.warehouse import audit, catalog
from tillhouse.warehouse.load import (
    ORDER_GRAIN,
    StarLoader,
    append_absent,
    quarantine,
    validate_and_materialize,
)
from tillhouse.warehouse.masters import PRODUCT_LOOKUP, merge_products
from tillhouse.warehouse.publish import publish, publish_reports
from tillhouse.warehouse.repair import repair_star
from tillhouse.warehouse.replay import replay_rejects
from tillhouse.warehouse.store import ADOPTED, Warehouse, open_star


def _recreate_warehouse(
    spark: SparkSession, database: str, location: str | None
) -> Warehouse:
    warehouse_dir = folder_or_scratch(spark, location, "warehouse")
    return catalog.create_warehouse(spark, database, str(warehouse_dir), reset=True)


def warehouse_create(
    spark: SparkSession,
    path: str,
    database: str = "tillhouse_star",
    location: str | None = None,
) -> DataFrame:
    """Create or replace a warehouse and its database, populate it and describe its columns."""
    source_star = open_star(spark, path)
    _recreate_warehouse(spark, database, location).adopt(source_star)
    return materialize(
        catalog.describe_columns(catalog.read_catalog_star(spark, database))
    )


def warehouse_lifecycle(
    spark: SparkSession,
    path: str,
    database: str = "tillhouse_shop",
    location: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create a warehouse from the exported star schema, load the feed and publish the reports.

    Writes the ten standard reports to ``output``, then reads back and returns the revenue rollup.
    The tables remain queryable in ``database``. A rerun overwrites the warehouse and the reports.
    """
    data = Dataset(spark, path)
    output_dir = folder_or_scratch(spark, output, "reports")
    feed_df = data.feed()
    masters, warehouse = run_concurrently(
        spark,
        data.masters().snapshot,
        lambda: _recreate_warehouse(spark, database, location).adopt(data.star()),
    )
    StarLoader(warehouse, masters).load(feed_df)
    publish_reports(warehouse.star(), output_dir)
    return spark.read.parquet(str(output_dir / reports.revenue_rollup.__name__))


def warehouse_live_view(
    spark: SparkSession,
    path: str,
    database: str = "tillhouse_live",
    location: str | None = None,
    cutover: str = "2025-10-01",
) -> DataFrame:
    """What the view ``store_quarterly_sales`` of a new warehouse shows after each of two loads.

    Lines received before the ``cutover`` form load 1. The view is defined once, while the tables
    are empty, and every session of the catalog can name it in ``database``.
    """
    data = Dataset(spark, path)
    feed_df = data.feed()
    is_before_cutover = col("received_at") < lit(cutover).cast("timestamp_ntz")
    masters, warehouse = run_concurrently(
        spark,
        data.masters().snapshot,
        lambda: _recreate_warehouse(spark, database, location),
    )
    loader = StarLoader(warehouse, masters)

    def load_and_snapshot(load_no: int, batch_df: DataFrame) -> DataFrame:
        loader.load(batch_df)
        view_df = spark.table(f"{database}.store_quarterly_sales")
        return materialize(view_df.selectExpr(f"{load_no} AS load_no", "*"))

    return load_and_snapshot(1, feed_df.filter(is_before_cutover)).union(
        load_and_snapshot(2, feed_df.filter(~is_before_cutover))
    )


def warehouse_repair(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Copy a star schema to a new warehouse, fix key violations and return each fact's outcome.

    Each date gets a single id. Orphaned, conflicting and duplicate fact rows are written to the
    ``fact_quarantine`` table.
    """
    return repair_star(open_star(spark, path), Warehouse(spark, location))


def _load_warehouse(data: Dataset, location: str | None) -> Warehouse:
    warehouse = Warehouse(data.spark, location)
    StarLoader(warehouse, data.masters()).load(data.feed())
    return warehouse


def star_load_batch(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Load the entire feed in one batch and return the stored fact table."""
    return (
        _load_warehouse(Dataset(spark, path), location)
        .star()
        .sales.select(*FACT_SALES.columns)
    )


def star_load_order_grain(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Load the fact table at order grain and return it with each order's count of dropped lines."""
    data = Dataset(spark, path)
    warehouse = Warehouse(spark, location)
    loader = StarLoader(warehouse, data.masters(), fact_key=ORDER_GRAIN)
    validated_df = validate_and_materialize(data.feed(), loader.masters.products)
    loader.load_validated(validated_df, loader.masters, new_label("load"))
    ignored_counts_df = feed.ignored_lines_per_order(
        enrich.accepted_lines(validated_df)
    )
    facts_df = warehouse.star().sales.join(ignored_counts_df, "transaction_id")
    return facts_df.select(*FACT_SALES.columns, "ignored_lines")


def star_load_incremental(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Merge the feed into a copy of the exported star schema and return the inserted fact rows."""
    data = Dataset(spark, path)
    warehouse = Warehouse(spark, location)
    loader, _ = run_concurrently(
        spark,
        lambda: StarLoader(warehouse, data.masters()),
        lambda: warehouse.adopt(data.star()),
    )
    label = loader.load(data.feed())
    return warehouse[FACT_SALES].written_by(label).select(*FACT_SALES.columns)


def feed_to_supplier_report(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Run end to end: load the raw feed into a star schema, then report supplier contribution."""
    return reports.supplier_contribution(
        _load_warehouse(Dataset(spark, path), location).star()
    )


def star_load_database(
    spark: SparkSession,
    path: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    loads: int = 2,
    connections: int = jdbc.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Load the feed into a JDBC database with key constraints and summarise its tables.

    The load runs ``loads`` times to demonstrate idempotency, using ``connections`` parallel tasks.
    If ``url`` is omitted, an embedded database is used, which only works in local mode.
    """
    data = Dataset(spark, path)
    masters = data.masters().snapshot()
    accepted_df = enrich.accepted_lines(
        validate_and_materialize(data.feed(), masters.products)
    )
    star_schema = star.build_star(accepted_df, masters).snapshot()
    with jdbc.open_database(spark, url, properties, connections) as database:
        for _ in range(loads):
            jdbc.write_star_jdbc(star_schema, database)
        return materialize(jdbc.summarize(spark, database))


def transaction_rejects(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Quarantine rejected lines, publish accepted lines and return the quarantine table."""
    data = Dataset(spark, path)
    warehouse = Warehouse(spark, location)
    with scratch_scope(spark):
        validated_df = validate_and_materialize(data.feed(), data.products())
        run_concurrently(
            spark,
            lambda: quarantine(
                warehouse, enrich.rejected_lines(validated_df), new_label("feed")
            ),
            lambda: publish(
                enrich.accepted_lines(validated_df),
                warehouse.location,
                "accepted_lines",
            ),
        )
    return warehouse[REJECTS].read()


def reject_replay(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Quarantine rejects, then replay those with unknown products against the newer master data."""
    data = Dataset(spark, path)
    warehouse = Warehouse(spark, location)
    rejected_df = enrich.rejected_lines(enrich.validate(data.feed(), data.products()))

    def create_replay_loader() -> StarLoader:
        master_dirs = restore_delivered_files(data, "products", "customers")
        return StarLoader(warehouse, csv_files.read_masters(spark, **master_dirs))

    loader, _ = run_concurrently(
        spark, create_replay_loader, lambda: quarantine(warehouse, rejected_df, "feed")
    )
    return replay_rejects(loader)


def product_master_upsert(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Write the product lookup table, then upsert the newer product export into it."""
    data = Dataset(spark, path)
    warehouse = Warehouse(spark, location)
    current_df = data.products().selectExpr("*", "'inserted' AS change")
    warehouse[PRODUCT_LOOKUP].append(current_df, ADOPTED)
    return merge_products(warehouse, read_delivered_products(data))


def _merge_dimension(
    data: Dataset, spec: Layout, source_df: DataFrame, location: str | None
) -> DataFrame:
    """Insert new rows into a copy of an exported dimension and flag them as ``inserted``."""
    warehouse = Warehouse(data.spark, location).adopt(data.star(), [spec])
    table, label = warehouse[spec], new_label("merge")
    append_absent(table, source_df, label)
    existing_df = table.read(before=label).selectExpr("*", "false AS inserted")
    return existing_df.union(table.written_by(label).selectExpr("*", "true"))


def dim_customer_merge(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Insert the feed's new customers into the stored dimension."""
    data = Dataset(spark, path)
    source_df = star.dim_customer(read_accepted_lines(data), data.customers())
    return _merge_dimension(data, DIM_CUSTOMER, source_df, location)


def dim_product_merge(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Insert the feed's newly sold products into the stored dimension."""
    data = Dataset(spark, path)
    source_df = star.dim_product(read_accepted_lines(data), data.products())
    return _merge_dimension(data, DIM_PRODUCT, source_df, location)


def dim_store_merge(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Insert the feed's new stores into the stored dimension, using the first name received."""
    data = Dataset(spark, path)
    source_df = star.dim_store(read_accepted_lines(data), data.products())
    return _merge_dimension(data, DIM_STORE, source_df, location)


def dim_supplier_merge(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Insert the feed's new suppliers into the stored dimension, using the first name received."""
    data = Dataset(spark, path)
    source_df = star.dim_supplier(read_accepted_lines(data), data.products())
    return _merge_dimension(data, DIM_SUPPLIER, source_df, location)


def dim_date_merge(
    spark: SparkSession, path: str, location: str | None = None
) -> DataFrame:
    """Extend the stored date dimension with the feed's new order dates."""
    data = Dataset(spark, path)
    return _merge_dimension(
        data, DIM_DATE, star.dim_date(read_accepted_lines(data)), location
    )


def primary_key_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find null or duplicate primary keys in the six star schema tables."""
    return audit.check_primary_keys(open_star(spark, path), EXPORT_NAMES)


def foreign_key_audit(spark: SparkSession, path: str) -> DataFrame:
    """The ids that facts name and dimensions lack, with the rows and revenue reports lose."""
    return audit.check_foreign_keys(open_star(spark, path))


def order_consistency_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find orders with conflicting dates or customers, or line totals != quantity * price."""
    return audit.check_orders(open_star(spark, path))
