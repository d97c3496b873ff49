"""Load order lines into the persisted star schema.

Loads are insert-only and idempotent. Each table receives only rows with new keys, and dimension
rows are committed before the facts that reference them. An interrupted load can therefore be
rerun, and late-arriving orders and duplicate lines need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillhouse.operators import enrich
from tillhouse.operators.enrich import MasterData
from tillhouse.operators.keys import materialize_if_large, insert_if_absent
from tillhouse.operators.star import Star, build_star
from tillhouse.schemas import DIMENSIONS, FACT_SALES, REJECTS, TRANSACTION_FIELDS
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.files import ZSTD_OPTIONS
from tillhouse.sources.jdbc import Database, read_star, write_star_jdbc
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Commit, StoredTable, new_label
from tillhouse.warehouse.store import Warehouse

# Supported fact table grains: one row per order and product, or one row per order.
LINE_GRAIN = FACT_SALES.key
ORDER_GRAIN = ("transaction_id",)


def validate_and_materialize(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Validate and materialize lines for reuse, omitting names and the raw text of valid lines."""
    validated = enrich.validate(
        lines, enrich.select_validation_columns(products)
    ).selectExpr(
        "* EXCEPT (raw, order_date)", "IF(reject_reason IS NULL, NULL, raw) AS raw"
    )
    return materialize(validated, **ZSTD_OPTIONS)


def append_absent(table: StoredTable, rows: DataFrame, label: str) -> None:
    """Append the rows whose key is not already in the table."""
    existing, key = table.read(), table.layout.key
    table.append(
        insert_if_absent(materialize_if_large(rows, existing, key), existing, key),
        label,
    )


def quarantine(warehouse: Warehouse, rejected: DataFrame, label: str) -> None:
    """Append the rejected lines that aren't already quarantined.

    Arrival numbers can collide across feeds, so lines are matched on both number and raw fields.
    """
    table = warehouse[REJECTS]
    line = struct(*TRANSACTION_FIELDS)
    new_rejects = insert_if_absent(
        rejected.withColumn("line", line),
        table.read_near(rejected).withColumn("line", line),
        ["arrival_no", "line"],
    )
    table.append(new_rejects, label)


class StarLoader:
    """Loads batches of raw lines into a warehouse, using a single snapshot of the master data.

    If ``database`` is set, the six star tables are written there; the quarantine stays in the warehouse.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        masters: MasterData,
        fact_key: Sequence[str] = LINE_GRAIN,
        database: Database | None = None,
    ):
        if tuple(fact_key) not in (LINE_GRAIN, ORDER_GRAIN):
            raise ValueError(f"the fact key must be {LINE_GRAIN} or {ORDER_GRAIN}")
        self.warehouse = warehouse
        self.masters = masters.snapshot()
        self.fact_key = tuple(fact_key)
        self.database = database

    def load(self, lines: DataFrame, label: str | None = None) -> str:
        """Validate raw lines, quarantine invalid ones, and insert new dimension and fact rows.

        Returns the load's label. Pass it to `StoredTable.written_by` to read the inserted rows.
        """
        label = label or new_label("load")
        lines = lines.select("arrival_no", *TRANSACTION_FIELDS)
        with scratch_scope(self.warehouse.spark):
            masters = self.masters.needed_for(lines)
            self.load_validated(
                validate_and_materialize(lines, masters.products), masters, label
            )
        return label

    def star(self) -> Star:
        """Return the star schema that this loader writes to."""
        spark = self.warehouse.spark
        return (
            read_star(spark, self.database) if self.database else self.warehouse.star()
        )

    def load_validated(
        self, validated: DataFrame, masters: MasterData, label: str
    ) -> None:
        """Write lines already validated against ``masters`` to the star schema or the quarantine."""
        star = build_star(enrich.accepted_lines(validated), masters, self.fact_key)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.write_star(star, label),
            lambda: quarantine(self.warehouse, enrich.rejected_lines(validated), label),
        )

    def write_star(self, star: Star, label: str) -> None:
        """Insert the new rows of ``star``: dimensions first, then facts.

        Fact files are staged concurrently, but committed only after all dimensions are committed.
        """
        if self.database:
            write_star_jdbc(star.snapshot(), self.database, self.fact_key)
            return
        commit_facts, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._stage_facts(star.sales, label),
            lambda: self.write_members(star, label),
        )
        commit_facts()

    def write_members(self, star: Star, label: str) -> None:
        map_concurrently(
            self.warehouse.spark,
            lambda table_and_rows: append_absent(*table_and_rows, label),
            ((self.warehouse[spec], star[spec]) for spec in DIMENSIONS),
        )

    def _stage_facts(self, facts: DataFrame, label: str) -> Commit:
        table = self.warehouse[FACT_SALES]
        return table.stage(
            insert_if_absent(facts, table.read_near(facts), self.fact_key), label
        )
