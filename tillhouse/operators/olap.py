"""OLAP operations on the star schema: slicing, joins, aggregation and period comparisons."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from tillhouse.functions import calendar, money
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import repartition_by_key, is_small
from tillhouse.operators.star import Star
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_SALES,
    REVENUE_TYPE,
    Layout,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

MAX_PUSHED_DATES = 2_000

# Dimension attributes available for slicing and grouping, in addition to the fact columns.
ATTRIBUTES = {
    DIM_DATE: (
        "full_date",
        "day",
        "month",
        "quarter",
        "half_year",
        "year",
        "season",
        "weather_season",
        "weekday_indicator",
    ),
    DIM_STORE: DIM_STORE.attributes,
    DIM_SUPPLIER: DIM_SUPPLIER.attributes,
    DIM_PRODUCT: DIM_PRODUCT.attributes,
    DIM_CUSTOMER: DIM_CUSTOMER.attributes,
}


def measure_aggregates() -> list[Column]:
    """Return aggregate expressions for the three additive measures over fact rows."""
    return [
        expr("sum(total_sale) AS revenue"),
        expr("sum(quantity) AS total_quantity"),
        expr("count(*) AS fact_rows"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the same measures from a finer grain."""
    return [
        sum_revenue("revenue"),
        expr("sum(total_quantity) AS total_quantity"),
        expr("sum(fact_rows) AS fact_rows"),
    ]


def sum_revenue(column: str, alias: str = "revenue") -> Column:
    """Sum revenue subtotals and cast the result to the type of a direct sum over the facts."""
    return expr(f"CAST(sum({column}) AS {REVENUE_TYPE}) AS {alias}")


def _filter_dimension(
    star: Star, dimension: Layout, filters: dict[str, object]
) -> DataFrame:
    """Return the dimension rows that match the filters on its attributes."""
    dim_df = star.attributes(dimension)
    for name in ATTRIBUTES[dimension]:
        if name in filters:
            value = filters[name]
            allowed = (
                list(value) if isinstance(value, (list, tuple, set, range)) else [value]
            )
            condition = col(name).isin(allowed)
            dim_df = dim_df.filter(
                condition | isnull(name) if None in allowed else condition
            )
    return dim_df


def _join_dimension(
    facts: DataFrame,
    star: Star,
    dimension: Layout,
    how: str,
    filters: dict[str, object],
) -> DataFrame:
    dim_df = _filter_dimension(star, dimension, filters)
    join_key = list(dimension.key)
    if dimension is DIM_DATE and "sale_year" in facts.columns:
        # Also join on the partition column so that date filters can prune year partitions.
        dim_df = dim_df.withColumn("sale_year", expr(calendar.SALE_YEAR_EXPR))
        join_key.append("sale_year")
    return lookup(facts, dim_df, join_key, how, traffic=star.sales)


def _push_down_date_filter(star: Star, filters: dict[str, object]) -> Star:
    """Push the matching date ids, as a short list or a range, into fact scans to skip row groups."""
    if filters.keys().isdisjoint(ATTRIBUTES[DIM_DATE]):
        return star
    dates = _filter_dimension(star, DIM_DATE, filters).select("date_id")
    date_rows = dates.take(MAX_PUSHED_DATES + 1)
    if 0 < len(date_rows) <= MAX_PUSHED_DATES:
        predicate = expr(
            f"date_id IN ({', '.join(f'{row.date_id}L' for row in date_rows)})"
        )
    else:
        predicate = col("date_id").between(
            *dates.selectExpr("min(date_id)", "max(date_id)").first()
        )
    return star.with_table(FACT_SALES, star.sales.filter(predicate))


def _find_large_dimensions(star: Star, dimensions: Sequence[Layout]) -> list[Layout]:
    """Return the dimensions too large to broadcast.

    Sizes are measured concurrently and cached for later joins.
    """
    tables = (star[dimension] for dimension in dimensions)
    small_flags = map_concurrently(star.sales.sparkSession, is_small, tables)
    return [
        dimension
        for dimension, can_broadcast in zip(dimensions, small_flags)
        if not can_broadcast
    ]


def _resolve_dimensions(
    names: Collection[str], known: Collection[str] = ()
) -> list[Layout]:
    """Return the dimensions that have these attributes; any other name must be in ``known``."""
    unknown = set(names).difference(known, *ATTRIBUTES.values())
    if unknown:
        raise ValueError(f"no dimension has the attributes {sorted(unknown)}")
    return [
        dimension
        for dimension, attributes in ATTRIBUTES.items()
        if set(attributes) & set(names)
    ]


def star_join(
    star: Star,
    dimensions: Sequence[Layout] = DIMENSIONS,
    optional: Collection[Layout] = (),
) -> DataFrame:
    """Join the facts to ``dimensions``: left joins for ``optional`` ones, otherwise inner joins."""
    _find_large_dimensions(star, dimensions)
    facts = star.sales
    for dimension in dimensions:
        how = "left" if dimension in optional else "inner"
        facts = _join_dimension(facts, star, dimension, how, {})
    return facts


def dated_sales(star: Star) -> DataFrame:
    """Inner join the facts to the date dimension to add calendar attributes."""
    return star_join(star, [DIM_DATE])


def slice_sales(star: Star, **filters: object) -> DataFrame:
    """Filter the facts by dimension attributes, each given as a value or a list of values."""
    star = _push_down_date_filter(star, filters)
    facts = star.sales
    for dimension in _resolve_dimensions(filters):
        facts = _join_dimension(facts, star, dimension, "left_semi", filters)
    return facts.selectExpr(*FACT_SALES.columns)


def aggregate_sales(
    star: Star,
    group_by: Sequence[str],
    require: Collection[Layout] = (),
    tasks: int | None = None,
    **filters: object,
) -> DataFrame:
    """Aggregate ``revenue``, ``total_quantity`` and ``fact_rows`` by fact or dimension columns.

    A fact is included only if it matches a row in every dimension used by ``group_by``,
    ``filters`` or ``require``. Small dimensions are joined before aggregating. For large ones, the
    facts are pre-aggregated by dimension key so that the join shuffles only subtotals. Use
    ``tasks`` to set the number of partitions when there are nearly as many groups as facts.
    """
    referenced_dims = _resolve_dimensions(
        group_by, known=star.sales.columns
    ) + _resolve_dimensions(filters)
    required_dims = [
        dimension
        for dimension in ATTRIBUTES
        if dimension in (*referenced_dims, *require)
    ]
    large_dims = _find_large_dimensions(star, required_dims)
    star = _push_down_date_filter(star, filters)
    facts = star.sales
    for dimension in required_dims:
        if dimension not in large_dims:
            facts = _join_dimension(facts, star, dimension, "inner", filters)
    if not large_dims:
        return (
            repartition_by_key(facts, tasks, *group_by)
            .groupBy(*group_by)
            .agg(*measure_aggregates())
        )

    available_columns = [name for name in group_by if name in facts.columns]
    grain = dict.fromkeys(
        [*available_columns, *(dimension.key[0] for dimension in large_dims)]
    )
    subtotals = joined = materialize(
        repartition_by_key(facts, tasks, *grain)
        .groupBy(*grain)
        .agg(*measure_aggregates())
    )
    for dimension in large_dims:
        dim_df = _filter_dimension(star, dimension, filters)
        joined = lookup(
            joined, dim_df, dimension.key, "inner", traffic=subtotals, tasks=tasks
        )
    return joined.groupBy(*group_by).agg(*rollup_aggregates())


def sales_rollup(star: Star, levels: Sequence[str]) -> DataFrame:
    """Aggregate the measures at every hierarchy level; ``rolled_up`` counts the collapsed levels."""
    rollup_depth_sql = " + ".join(f"grouping({level})" for level in levels)
    detail = aggregate_sales(star, levels)
    return detail.rollup(*levels).agg(
        expr(f"int({rollup_depth_sql}) AS rolled_up"), *rollup_aggregates()
    )


def with_group_average(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the ``group_total``, ``group_rows`` and ``group_average`` of each row's group.

    Each group is processed by a single task, so use this only on bounded groups, such as series
    with one row per calendar period.
    """
    window = Window.partitionBy(*group_by)
    totals = {
        "group_total": F.sum(value_column).over(window),
        "group_rows": count(value_column).over(window),
    }
    return df.withColumns(totals).withColumn(
        "group_average", money.safe_divide("group_total", "group_rows")
    )


def previous_period(value_column: str, group_by: Sequence[str], period: str) -> Column:
    """Return the group's value in the immediately preceding period, or null if it has no row."""
    window_sql = f"OVER (PARTITION BY {', '.join(group_by)} ORDER BY {period})"
    return expr(
        f"IF(lag({period}) {window_sql} = ({period}) - 1, lag({value_column}) {window_sql}, NULL)"
    )


def with_period_change(
    df: DataFrame, group_by: Sequence[str], period: str, value_column: str
) -> DataFrame:
    """Add the ``previous`` period's value and the percentage ``change`` from it.

    Rows are range-partitioned by ``group_by``, so sorting by those columns needs no extra shuffle.
    """
    with_previous = df.repartitionByRange(*group_by).withColumn(
        "previous", previous_period(value_column, group_by, period)
    )
    return with_previous.withColumn(
        "change", money.percent_change(value_column, "previous")
    )
