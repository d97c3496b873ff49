"""Helpers for running vectorized kernels on size-bounded Arrow slices and accessing buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillhouse.sources.scratch import add_package_to_worker_path

# Approximate number of bytes or list items per kernel call. A larger row is never split.
SLICE_SIZE = 2 * 1024 * 1024
# Slice size for kernels that need tens of bytes of working memory per byte of text.
SMALL_SLICE_SIZE = SLICE_SIZE // 8
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or duplicate IDs."""
    return xxhash64("doc_id", "text")


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF, slicing batches by the ``size`` of the first column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            kernel(*(array[span] for array in arrays))
            for span in slice_by_size(arrays[0], size)
        )
        return pa.concat_arrays(results)

    _configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(*columns)


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_row_result(
        df.select(struct("*").alias("row"), result.alias("result"))
    )


def flatten_row_result(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs, preferring ``result`` on name collisions."""
    row_fields, result_fields = (
        df.schema[name].dataType.names for name in ("row", "result")
    )
    retained_fields = [
        name for name in row_fields if name.lower() not in map(str.lower, result_fields)
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_fields), "result.*"
    )


def map_arrow_slices(
    df: DataFrame,
    kernel: Callable[..., pa.RecordBatch],
    result_schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Map ``kernel`` over Arrow batches, slicing them by the ``size`` of the first column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_size(batch[0], size):
                yield kernel(*batch[span].columns)

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, result_schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice instead of 64 MB, unless the session sets its own limit."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_SIZE)


def slice_by_size(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Split a string or list array into consecutive slices of about ``size`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_bounds(length_fn(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    ]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each item, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each item's position within its run, given the lengths of consecutive runs."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array by splitting ``data`` at the offsets in ``bounds``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def to_lists(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), items)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
