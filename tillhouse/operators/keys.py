"""Key-based deduplication, insert-if-absent and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tillhouse.operators.joins import prefilter_by_ids
from tillhouse.operators.sizing import is_tiny, is_small
from tillhouse.sources.files import ZSTD_OPTIONS
from tillhouse.sources.scratch import materialize

# A separate min_by per column avoids a sort, but each one shuffles a copy of the order column.
_MAX_SEPARATE_VALUES = 3


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, count_as: str | None = None
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key; ``order`` must be unique.

    Uses an aggregate rather than a window, so skewed keys are reduced before the shuffle.
    If given, ``count_as`` names an extra column with the number of input rows per key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    count_columns = [count_as] if count_as else []
    if len(value_columns) > _MAX_SEPARATE_VALUES:
        agg_exprs, value_columns = [
            f"min_by(struct({', '.join(value_columns)}), {order}) AS kept"
        ], ["kept.*"]
    else:
        agg_exprs = [f"min_by({name}, {order}) AS {name}" for name in value_columns]
    agg_exprs += (f"count(*) AS {name}" for name in count_columns)
    return (
        rows.groupBy(*key)
        .agg(*map(expr, agg_exprs))
        .select(*key, *value_columns, *count_columns)
    )


def drop_repeats(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like `first_per_key`, for wide rows that are cheap to rescan (e.g. stored ones).

    Only the keys are shuffled to find duplicates. If few keys are duplicated, rows with unique
    keys skip the shuffle. Either way, the result is also cheap to rescan.
    """
    if is_tiny(rows):
        return first_per_key(rows, key, order)
    counts = rows.groupBy(*key).agg(expr("count(*) AS key_rows"))
    duplicate_keys = materialize(
        counts.filter("key_rows > 1").select(*key), **ZSTD_OPTIONS
    )
    if not is_small(duplicate_keys):
        return materialize(first_per_key(rows, key, order), **ZSTD_OPTIONS)
    join_condition = [rows[name].eqNullSafe(duplicate_keys[name]) for name in key]
    unique_rows = rows.join(broadcast(duplicate_keys), join_condition, "left_anti")
    duplicate_rows = rows.join(broadcast(duplicate_keys), join_condition, "left_semi")
    return materialize(
        first_per_key(duplicate_rows, key, order), **ZSTD_OPTIONS
    ).unionByName(unique_rows)


def materialize_if_large(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Materialize expensive rows before `insert_if_absent`, unless both inputs are small."""
    if is_tiny(incoming) and is_small(existing.selectExpr(*key)):
        return incoming
    return materialize(incoming, **ZSTD_OPTIONS)


def insert_if_absent(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``.

    The first key column must be an integer id. For a large table, the potentially conflicting keys
    are materialized so that their size is known. If small, they are broadcast and no incoming rows
    are shuffled; otherwise only the incoming rows within their id range are shuffled.
    ``incoming`` may be read several times, so use `materialize_if_large` if it is expensive.
    """
    existing_keys = existing.selectExpr(*key)
    if is_small(existing_keys):
        return incoming.join(existing_keys, list(key), "left_anti")
    existing_keys = materialize(prefilter_by_ids(existing_keys, incoming, key[0]))
    if is_small(existing_keys):
        return incoming.join(broadcast(existing_keys), list(key), "left_anti")
    min_id, max_id = existing_keys.agg(F.min(key[0]), F.max(key[0])).first()
    in_id_range = coalesce(col(key[0]).between(min_id, max_id), lit(False))
    new_in_range = incoming.filter(in_id_range).join(
        existing_keys.hint("merge"), list(key), "left_anti"
    )
    return new_in_range.unionByName(incoming.filter(~in_id_range))


def upsert(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current``, replacing matched rows in full and deleting none.

    Both inputs must have one row per key. The ``change`` column is ``inserted``, ``updated``,
    ``unchanged`` or, for keys absent from ``incoming``, ``kept``.
    """
    value_columns_sql = ", ".join(name for name in current.columns if name not in key)
    before = current.selectExpr(*key, f"struct({value_columns_sql}) AS before")
    after = incoming.selectExpr(*key, f"struct({value_columns_sql}) AS after")
    change_sql = """
        CASE WHEN after IS NULL THEN 'kept'
             WHEN before IS NULL THEN 'inserted'
             WHEN before <=> after THEN 'unchanged'
             ELSE 'updated' END AS change"""
    merged = before.join(after, list(key), "full")
    return merged.selectExpr(
        *key, "coalesce(after, before) AS latest", change_sql
    ).select(*key, "latest.*", "change")
