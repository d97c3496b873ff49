"""Test helpers for building small Parquet tables from Python rows and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Layout
from tillhouse.sources.dataset import EXPORT_NAMES
from tillhouse.sources.scratch import materialize

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_arrow_table(
    rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def write_table(data_dir: Path, spec: Layout, rows: Iterable[Sequence]) -> None:
    """Write the rows to the table's Parquet file in the data directory."""
    name = EXPORT_NAMES.get(spec, spec.name)
    pq.write_table(create_arrow_table(rows, spec.types), data_dir / f"{name}.parquet")


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a materialized DataFrame from rows with the given column names and types."""
    return materialize(
        spark.createDataFrame(
            create_arrow_table(rows, column_types), Layout("", column_types).ddl
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving row order and stored timestamp values."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        collect_rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
