"""Table size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_SLIGHT_BYTES = 8 * _MIN_SPLIT_BYTES

# Target on-disk bytes per memory-intensive task. Rows take about ten times their on-disk size in a
# sort or hash table, and one task may run several of those.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
# A task with a single sort or hash table can handle this multiple of STORED_BYTES_PER_TASK.
_SHARES_PER_PLAIN_TASK = 4
# Maximum rows per task, regardless of their size in bytes. Applies when the row count is known.
ROWS_PER_TASK = 500_000
_MAX_TASKS = 100_000
# The size that Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# The broadcast threshold applies to compressed files; in memory, a table may take this multiple.
MAX_EXPANSION = 10
_FIXED_WIDTH_BYTES_SQL = "8L"
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, StructType)
_MAX_CACHED_SOURCES = 1_000
_decoded_size_cache: dict[tuple, int] = {}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Per session inside `bounded_tasks`: its original settings and the task counts of active contexts.
_session_size_limits: dict[SparkSession, tuple[dict[str, str], list[int]]] = {}
_size_limits_lock = Lock()


def source_bytes(table: DataFrame) -> int:
    """Return the total size of a table's sources; a source of unknown size counts as very large.

    For files this is the actual size rather than an estimate, so it is an upper bound for stored
    tables and for any filter or aggregation of them.
    """
    return sum(_get_source_sizes(table).values())


def _get_source_sizes(table: DataFrame) -> dict[JavaObject, int]:
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return {source: int(str(source.stats().sizeInBytes())) for source in sources}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or 0 if broadcasting is disabled."""
    return max(0, _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")))


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def is_small(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast.

    Its sources must fit the broadcast threshold on disk, and `MAX_EXPANSION` times that in memory.
    Strings and arrays can have any compression ratio, so for a table with variable-width columns
    each source is also scanned once to measure its decoded size.
    """
    spark = table.sparkSession
    source_sizes = _get_source_sizes(table)
    limit = broadcast_limit(spark)
    if sum(source_sizes.values()) > limit:
        return False
    if not any(
        isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in table.schema
    ):
        return True
    decoded_size = sum(
        _decoded_bytes(spark, source, size)
        for source, size in source_sizes.items()
        if size
    )
    return decoded_size <= MAX_EXPANSION * limit


def _decoded_bytes(spark: SparkSession, source: JavaObject, stored_bytes: int) -> int:
    cache_key = (source.semanticHash(), stored_bytes)
    if (decoded_size := _decoded_size_cache.get(cache_key)) is None:
        if len(_decoded_size_cache) >= _MAX_CACHED_SOURCES:
            _decoded_size_cache.clear()
        of_rows = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows
        rows = DataFrame(of_rows(spark._jsparkSession, source), spark)
        total_size_sql = (
            f"coalesce(sum({_value_size_sql('struct(*)', rows.schema)}), 0)"
        )
        decoded_size = _decoded_size_cache[cache_key] = (
            rows.coalesce(1).selectExpr(total_size_sql).first()[0]
        )
    return decoded_size


def _value_size_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"({_FIXED_WIDTH_BYTES_SQL} + coalesce(octet_length({value}), 0))"
    if isinstance(kind, ArrayType):
        element_size_sql = _value_size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 0L, (bytes, item) -> bytes + {element_size_sql}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    return _FIXED_WIDTH_BYTES_SQL


def is_tiny(table: DataFrame) -> bool:
    """Return whether the table's sources are too small for an extra optimization step to pay off."""
    return source_bytes(table) <= _SLIGHT_BYTES


def task_count(table: DataFrame, growth: float = 1, rows: int = 0) -> int | None:
    """Return the task count that bounds per-task input for ``growth`` times the table's size.

    ``rows`` is the number of rows that the step produces from the table, if known. Returns None,
    leaving the choice to Spark, if one task per core is enough or neither size is known.
    """
    size = source_bytes(table)
    tasks_by_size = (
        growth * size / STORED_BYTES_PER_TASK if size < _UNKNOWN_BYTES else 0
    )
    tasks = min(math.ceil(max(tasks_by_size, rows / ROWS_PER_TASK)), _MAX_TASKS)
    return tasks if tasks > table.sparkSession.sparkContext.defaultParallelism else None


def repartition_by_key(rows: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition to a `task_count`, if given, before a step that shuffles by this key anyway.

    Spark sizes partitions by compressed bytes, which is a poor predictor of memory usage.
    """
    return rows.repartition(tasks, *key) if tasks else rows


@contextmanager
def bounded_tasks(table: DataFrame, growth: float = 1, rows: int = 0) -> Iterator[None]:
    """Limit the partition size of scans and shuffles that run inside the context.

    Unlike `repartition_by_key`, this lets partial aggregation reduce skewed keys before the
    shuffle. Spark reads these sizes only from the session config, so for a table with a
    `task_count` the config is overridden until the last active context exits. Concurrent jobs also
    get smaller tasks, but their results are unaffected.
    """
    spark = table.sparkSession
    tasks = task_count(table, growth, rows)
    if not tasks:
        yield
        return
    with _size_limits_lock:
        current_conf = {
            name: spark.conf.get(name)
            for name in (_SHUFFLE_PARTITIONS_KEY, *_PARTITION_SIZE_KEYS)
        }
        original_conf, task_counts = _session_size_limits.setdefault(
            spark, (current_conf, [])
        )
        task_counts.append(tasks)
        _set_partition_sizes(spark, original_conf, task_counts)
    try:
        yield
    finally:
        with _size_limits_lock:
            task_counts.remove(tasks)
            if not task_counts:
                del _session_size_limits[spark]
            _set_partition_sizes(spark, original_conf, task_counts)


def _set_partition_sizes(
    spark: SparkSession, own: dict[str, str], counts: list[int]
) -> None:
    max_partition_bytes = _SHARES_PER_PLAIN_TASK * STORED_BYTES_PER_TASK
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, max([int(own[_SHUFFLE_PARTITIONS_KEY]), *counts])
    )
    for name in _PARTITION_SIZE_KEYS:
        spark.conf.set(
            name,
            min(_parse_bytes(own[name]), max_partition_bytes) if counts else own[name],
        )


def ensure_parallelism(table: DataFrame, *key: str) -> DataFrame:
    """Repartition a table with too few splits for half the cores, before expensive per-row work."""
    splits = source_bytes(table) / _MIN_SPLIT_BYTES
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(*key) if splits < cores / 2 else table
