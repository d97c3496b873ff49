"""Sorting, top-k and running sums that avoid moving a whole table or group into one task.

An ``order`` is a list of column names; ``-name`` sorts descending. Nulls sort lowest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number, spark_partition_id

from tillhouse.operators.sizing import repartition_by_key
from tillhouse.sources.scratch import materialize


def _sort_keys(order: Sequence[str]) -> list[Column]:
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in order]


def sort_report(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.orderBy(*_sort_keys(order))


def top_k(
    df: DataFrame, order: Sequence[str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or for each ``per`` group with a ``rank``.

    In both cases Spark applies the limit within each task before the shuffle.
    """
    if not per:
        return sort_report(df, order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*_sort_keys(order)))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def with_running_sums(
    df: DataFrame,
    order: Sequence[str],
    sum_exprs: Mapping[str, str],
    per: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add running sums over all rows or within each ``per`` group; ``order`` must have no ties.

    ``sum_exprs`` maps an output name to a SQL expression; summing ``1`` gives row numbers. The
    column ``name`` includes the current row, and ``name_total`` is the total for the whole group.
    Group columns and summed values must not be null.

    The rows are range-partitioned by the sort order. Each range is summed in its own task and then
    offset by the subtotals of the preceding ranges, of which there is one per partition.
    ``tasks`` sets the number of ranges.
    """
    sort_keys = _sort_keys(order)
    partitioned = df.repartitionByRange(*([tasks] if tasks else []), *per, *sort_keys)
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    with_range_no = materialize(
        partitioned.withColumn("range_no", spark_partition_id())
    )
    subtotals = with_range_no.groupBy(*per, "range_no").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    group_window = Window.partitionBy(*per)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *per,
        "range_no",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in sum_exprs
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_exprs),
    )
    range_window = Window.partitionBy(*per, "range_no").orderBy(*sort_keys)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        + F.expr(f"coalesce({name}_before, 0)")
        for name, expr in sum_exprs.items()
    }
    join_key = [*per, "range_no"]
    result = (
        repartition_by_key(with_range_no, tasks, *join_key)
        .join(offsets, join_key)
        .withColumns(running_sums)
    )
    return result.drop("range_no", *(f"{name}_before" for name in sum_exprs))
