"""File-based warehouse holding the six star schema tables and the quarantine of rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import SALE_YEAR_EXPR
from tillhouse.operators.star import Star
from tillhouse.schemas import (
    DIMENSIONS,
    FACT_SALES,
    REJECTS,
    REVENUE_TYPE,
    STAR_TABLES,
    Layout,
)
from tillhouse.session import map_concurrently
from tillhouse.sources import jdbc
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import folder_or_scratch
from tillhouse.sources.table import StoredTable, id_block_partition

# Commit label for rows imported from a previous warehouse.
ADOPTED = "adopted"
# Rejects are rare and arrival numbers from files are sparse, so each partition spans a wider id range.
_ARRIVAL_BITS = 40


class Warehouse:
    """The tables stored under ``path``, or a new warehouse in scratch space if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.location = folder_or_scratch(spark, path, "warehouse")
        fact_partitions = id_block_partition("transaction_id") | {
            "sale_year": SALE_YEAR_EXPR
        }
        self._tables = {
            FACT_SALES: StoredTable(self.location, FACT_SALES, fact_partitions),
            REJECTS: StoredTable(
                self.location, REJECTS, id_block_partition("arrival_no", _ARRIVAL_BITS)
            ),
        }

    def __getitem__(self, spec: Layout) -> StoredTable:
        return self._tables.setdefault(spec, StoredTable(self.location, spec))

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return str(self.location / "_progress" / stream_name)

    def star(self) -> Star:
        """Return a snapshot of the star schema that is unaffected by later loads.

        Loads commit dimensions before facts, so listing the fact table first guarantees that every
        loaded fact in the snapshot has its dimension rows.
        """
        parts = {spec: self[spec].parts() for spec in (FACT_SALES, *DIMENSIONS)}
        return Star(lambda spec: self[spec].read_parts(parts[spec]))

    def adopt(self, star: Star, tables: Sequence[Layout] = STAR_TABLES) -> Warehouse:
        """Initialize the warehouse with an unmodified copy of ``star``. Idempotent."""
        for spec in tables:
            if any(part.label != ADOPTED for part in self[spec].history()[:1]):
                raise ValueError(
                    f"{self[spec].location} was already loaded from elsewhere"
                )
        commits = map_concurrently(
            self.spark, lambda spec: self[spec].stage(star[spec], ADOPTED), tables
        )
        for commit in commits:
            commit()
        return self

    def inventory(self) -> DataFrame:
        """Return each table's row count and distinct key count, plus the fact table's revenue."""

        def summarize_table(spec: Layout) -> DataFrame:
            revenue_expr = (
                "coalesce(sum(total_sale), 0)" if spec is FACT_SALES else "NULL"
            )
            df = self[spec].read()
            return df.selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {', '.join(spec.key)}) AS key_count",
                f"CAST({revenue_expr} AS {REVENUE_TYPE}) AS revenue",
            )

        return reduce(DataFrame.union, map(summarize_table, (*STAR_TABLES, REJECTS)))


def open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    warehouse = Warehouse(spark, path)
    warehouse[FACT_SALES].location.require("fact table")
    return warehouse


def is_warehouse(spark: SparkSession, path: str) -> bool:
    return (
        not path.startswith("jdbc:")
        and Warehouse(spark, path)[FACT_SALES].location.exists()
    )


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star schema at ``path``: an exported dataset folder, a warehouse or a JDBC URL."""
    if path.startswith("jdbc:"):
        return jdbc.read_star(spark, jdbc.Database(path))
    dataset = Dataset(spark, path)
    if dataset.location(FACT_SALES).exists():
        return dataset.star()
    return open_existing_warehouse(spark, path).star()
