"""Persisted aggregates that a stream updates incrementally by appending deltas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.schemas import Layout
from tillhouse.sources.files import Location
from tillhouse.sources.table import StoredTable, new_label
from tillhouse.warehouse.compaction import parts_to_merge

RowFilter = Callable[[DataFrame], DataFrame]


class RunningTotals:
    """Running sums by key, with the table spec's non-key columns as measures.

    Each batch appends its own subtotals, so write cost doesn't grow with the history. Subtotals
    are aggregated on read and compacted periodically. Keys whose measures are all zero are
    dropped.
    """

    def __init__(self, folder: Location, spec: Layout):
        self.table = StoredTable(folder, spec)

    def add(self, deltas: DataFrame, label: str) -> None:
        """Add signed deltas to the totals. Idempotent per label."""
        if parts := parts_to_merge(self.table):
            self.table.replace(
                self._summed(self.table.read_parts(parts)), new_label("fold"), parts
            )
        self.table.append(self._summed(deltas), label)

    def restart(self, df: DataFrame, label: str) -> None:
        """Overwrite all totals with the sums of ``df``. Idempotent per label."""
        self.table.replace(self._summed(df), label)

    def read(self, only: RowFilter | None = None) -> DataFrame:
        """Return the totals, applying the optional key filter ``only`` before aggregating."""
        subtotals = self.table.read()
        return self._summed(only(subtotals) if only else subtotals)

    def _summed(self, df: DataFrame) -> DataFrame:
        spec = self.table.layout
        measures = self.table.layout.attributes
        sums = (
            expr(f"CAST(sum({name}) AS {spec.types[name]}) AS {name}")
            for name in measures
        )
        totals = df.groupBy(*spec.key).agg(*sums)
        return totals.filter(" OR ".join(f"{name} <> 0" for name in measures))


class RetractableRows:
    """Result rows that later batches can retract. A row is live while its +1/-1 signs sum to 1."""

    def __init__(self, folder: Location, name: str, types: dict[str, str]):
        self.columns = list(types)
        self._totals = RunningTotals(
            folder, Layout(name, types | {"sign": "int"}, tuple(types))
        )

    def revise(self, retractions: DataFrame, inserts: DataFrame, label: str) -> None:
        """Apply retractions and inserts, idempotently per label. Rows in both are not written."""
        negative_deltas = retractions.selectExpr(*self.columns, "-1 AS sign")
        self._totals.add(
            negative_deltas.union(inserts.selectExpr(*self.columns, "1")), label
        )

    def read(self, only: RowFilter | None = None) -> DataFrame:
        return self._totals.read(only).drop("sign")
