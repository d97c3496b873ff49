"""Jobs that read, clean, enrich and profile the raw inputs in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import feed
from tillhouse.operators import cleanse, enrich
from tillhouse.schemas import (
    CSV_LINES,
    CUSTOMER_FIELDS,
    PRODUCT_FIELDS,
    TRANSACTION_FIELDS,
)
from tillhouse.sources import archive, csv_files
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import scratch_folder


def restore_delivered_files(data: Dataset, *kinds: str) -> dict[str, str]:
    """Restore archived CSV files to scratch space and return the directory for each kind."""
    return archive.restore_files(
        data.read(CSV_LINES), scratch_folder(data.spark, "csv"), kinds
    )


def read_delivered_products(data: Dataset) -> DataFrame:
    """Read the product export from the archived delivery as a typed lookup table."""
    products_dir = restore_delivered_files(data, "products")["products"]
    return cleanse.clean_products(csv_files.read_products(data.spark, products_dir))


def read_accepted_lines(data: Dataset) -> DataFrame:
    return enrich.accepted_lines(enrich.validate(data.feed(), data.products()))


def _read_files(
    spark: SparkSession, path: str, kind: str, fields: Sequence[str]
) -> DataFrame:
    lines_df = csv_files.read_lines(
        spark, restore_delivered_files(Dataset(spark, path), kind)[kind], fields
    )
    return lines_df.select(archive.file_no("source_file").alias("file_no"), *fields)


def read_product_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered product files as raw string columns."""
    return _read_files(spark, path, "products", PRODUCT_FIELDS)


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered customer files as raw string columns."""
    return _read_files(spark, path, "customers", CUSTOMER_FIELDS)


def read_transaction_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered transaction files, flagging lines with too few fields as malformed."""
    return cleanse.flag_malformed(
        _read_files(spark, path, "transactions", TRANSACTION_FIELDS)
    )


def product_master_clean(spark: SparkSession, path: str) -> DataFrame:
    """Return the typed product lookup: first row per id, with prices and store ids cleaned."""
    return Dataset(spark, path).products()


def customer_master_clean(spark: SparkSession, path: str) -> DataFrame:
    """Return the typed customer lookup: first row per id, with gender trimmed."""
    return Dataset(spark, path).customers()


def order_date_parse(spark: SparkSession, path: str) -> DataFrame:
    """Parse the feed's order dates in both lenient and strict mode and add calendar attributes."""
    return feed.order_calendar(Dataset(spark, path).feed())


def enrich_large_masters(
    spark: SparkSession, path: str, strategy: str = "merge"
) -> DataFrame:
    """Enrich accepted lines from master tables of any size without holding them in memory."""
    data = Dataset(spark, path)
    return enrich.enrich(data.feed(), data.masters(), strategy).selectExpr(
        *("arrival_no", "order_id", "order_ts"),
        *("product_id", "product_name", "product_price AS price"),
        *("supplier_id", "supplier_name", "store_id", "store_name"),
        *("customer_id", "customer_known", "customer_name", "gender"),
        *("quantity", "sale AS total_sale"),
    )


def duplicate_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """List the lines dropped by deduplication and flag conflicts with the retained line."""
    return feed.duplicate_conflicts(read_accepted_lines(Dataset(spark, path)))


def late_sales_restatement(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue that arrived after month end, and the maximum delay, per store and month."""
    return feed.late_sales_restatement(read_accepted_lines(Dataset(spark, path)))


def feed_field_faults(spark: SparkSession, path: str) -> DataFrame:
    """Count missing, unparseable and non-canonical values per feed field and month."""
    return feed.field_quality_counts(Dataset(spark, path).feed())


def master_data_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Find product and customer ids that appear in the feed but not in the master data."""
    data = Dataset(spark, path)
    return feed.master_data_gaps(data.feed(), data.masters())
