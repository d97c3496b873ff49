"""Reader for a dataset directory of raw inputs and an exported star schema, as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators import cleanse
from tillhouse.operators.enrich import MasterData
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.operators.star import Star
from tillhouse.schemas import Layout
from tillhouse.sources.files import Location

# Maps each star schema table to its name in an export.
EXPORT_NAMES = {
    schemas.DIM_CUSTOMER: "dw_customers",
    schemas.DIM_PRODUCT: "dw_products",
    schemas.DIM_STORE: "dw_stores",
    schemas.DIM_SUPPLIER: "dw_suppliers",
    schemas.DIM_DATE: "dw_dates",
    schemas.FACT_SALES: "dw_sales",
}


class Dataset:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, spec: Layout) -> Location:
        return self.folder / f"{EXPORT_NAMES.get(spec, spec.name)}.parquet"

    def read(self, spec: Layout) -> DataFrame:
        path = self.location(spec).require(spec.name)
        return self.spark.read.schema(spec.ddl).parquet(str(path))

    def feed(self) -> DataFrame:
        """Read the raw order lines, partitioned for parallel parsing."""
        return ensure_parallelism(self.read(schemas.TRANSACTION_FEED), "arrival_no")

    def products(self) -> DataFrame:
        """Read the product master as a typed lookup table."""
        return cleanse.clean_products(self.read(schemas.PRODUCT_MASTER))

    def customers(self) -> DataFrame:
        """Read the customer master as a typed lookup table."""
        return cleanse.clean_customers(self.read(schemas.CUSTOMER_MASTER))

    def masters(self) -> MasterData:
        return MasterData(self.products(), self.customers())

    def star(self) -> Star:
        return Star(self.read)
