"""Joins that scale to very large lookup tables and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, shiftright

from tillhouse.operators.sizing import repartition_by_key, is_small
from tillhouse.sources.scratch import materialize

STRATEGIES = ("auto", "merge")

# Target number of rows per salt value for a skewed key.
ROWS_PER_SALT = 5_000
MAX_SALTS = 8_192
# Only the n most frequent keys are salted. Any other key holds less than 1/n of the rows.
MAX_SALTED_KEYS = 50_000
# Maximum number of ids, or id blocks, that `prefilter_by_ids` broadcasts.
MAX_PROBE_IDS = 4_000_000
# Maximum ranges that `prefilter_by_ids` pushes down, and the number of blocks they are built from.
MAX_ID_RANGES = 64
_RANGE_RESOLUTION = 4_096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    strategy: str = "auto",
    traffic: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, as a left, inner, semi or anti join.

    With strategy ``auto``, a table that passes `is_small` is broadcast. Otherwise, and always with
    strategy ``merge``, this uses a sort-merge join, which can spill to disk, and salts skewed keys
    across many tasks. Key frequencies are counted on ``traffic`` if given, to avoid computing an
    expensive ``rows`` twice. The ``spread_by`` columns are hashed into the salt to also split a
    key's rows within one input partition. Streams can't be counted, so their skew is left to
    adaptive query execution. ``tasks`` sets the number of partitions for the sort-merge join.
    """
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose from {STRATEGIES}"
        )
    key = [key] if isinstance(key, str) else list(key)
    if strategy == "auto" and is_small(table):
        return rows.join(broadcast(table), key, how)
    if rows.isStreaming:
        return rows.join(table.hint("merge"), key, how)

    skewed_keys = broadcast(
        _find_skewed_keys(rows if traffic is None else traffic, key)
    )
    # Null keys never match, so those rows can go to any partition. The salt is based on the input
    # partition id, which splits even identical rows and is deterministic across task retries.
    null_key_sql = " OR ".join(f"{column} IS NULL" for column in key)
    row_hash_sql = f"bigint(hash({', '.join(spread_by)}))" if spread_by else "0"
    salt_sql = f"int(pmod(spark_partition_id() + {row_hash_sql}, IF({null_key_sql}, {MAX_SALTS}, nvl(salts, 1))))"
    all_salts_sql = "explode(sequence(0, coalesce(salts, 1) - 1))"
    salted = (
        rows.join(skewed_keys, key, "left")
        .withColumn("salt", expr(salt_sql))
        .drop("salts")
    )
    replicated = (
        table.join(skewed_keys, key, "left")
        .withColumn("salt", expr(all_salts_sql))
        .drop("salts")
    )
    salted, replicated = (
        repartition_by_key(side, tasks, *key, "salt") for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*key, "salt"], how).drop("salt")


def _find_skewed_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    counts = rows.groupBy(*key).count().filter(f"count > {ROWS_PER_SALT}")
    top_keys = counts.orderBy(desc("count"), *key).limit(MAX_SALTED_KEYS)
    salt_count_sql = f"int(least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS})) AS salts"
    return top_keys.selectExpr(*key, salt_count_sql)


def prefilter_by_ids(table: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Return a subset of ``table`` that includes every row whose id occurs in ``batch``.

    This lets a batch join a very large history or master table with one scan and no shuffle of
    that table: the batch's id ranges skip row groups, and a broadcast semi join filters the rest.
    If there are too many ids to broadcast, those outside the table's id range are dropped first.
    If there are still too many, blocks of adjacent ids are broadcast instead, with a block size
    large enough to bound their number.
    """
    if is_small(table):
        return table
    ids = materialize(batch.selectExpr(f"{id_column} AS id").dropna().distinct())
    min_id, max_id, id_count = _get_id_stats(ids, "id")
    if id_count > MAX_PROBE_IDS:
        table_min, table_max, _ = _get_id_stats(
            table.filter(col(id_column).between(min_id, max_id)), id_column
        )
        ids = ids.filter(col("id").between(table_min, table_max))
        min_id, max_id, id_count = _get_id_stats(ids, "id")
    if not id_count:
        return table.limit(0)
    range_filters = (
        f"{id_column} >= {start}L AND {id_column} <= {end}L"
        for start, end in _ranges(ids, max_id - min_id)
    )
    shift_bits = (
        0
        if id_count <= MAX_PROBE_IDS
        else _compute_shift_bits(max_id - min_id, MAX_PROBE_IDS)
    )
    blocks = ids.select(shiftright("id", shift_bits).alias("id_block")).distinct()
    join_condition = shiftright(id_column, shift_bits) == col("id_block")
    return table.filter(" OR ".join(range_filters)).join(
        broadcast(blocks), join_condition, "left_semi"
    )


def _get_id_stats(rows: DataFrame, id_column: str) -> Row:
    return rows.selectExpr(f"min({id_column})", f"max({id_column})", "count(*)").first()


def _compute_shift_bits(span: int, max_blocks: int) -> int:
    """Return the right shift that maps an id span to at most about ``max_blocks`` blocks."""
    return (span // max_blocks).bit_length()


def _ranges(ids: DataFrame, span: int) -> list[tuple[int, int]]:
    """Return up to `MAX_ID_RANGES` ranges that cover all ids and exclude the widest gaps.

    A single range would be correct, but one late-arriving order would then force a scan of all
    history since that order.
    """
    blocks = ids.groupBy(shiftright("id", _compute_shift_bits(span, _RANGE_RESOLUTION)))
    block_bounds = sorted(
        row[1:] for row in blocks.agg(F.min("id"), F.max("id")).collect()
    )
    gaps = [(lower[1], upper[0]) for lower, upper in pairwise(block_bounds)]
    widest_gaps = nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    boundaries = [block_bounds[0][0], *chain(*sorted(widest_gaps)), block_bounds[-1][1]]
    return list(zip(boundaries[::2], boundaries[1::2]))
