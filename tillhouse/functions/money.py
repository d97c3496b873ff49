"""Monetary column expressions. Amounts are exact decimals; only ratios use floating point.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.schemas import AMOUNT_TYPE


def line_amount(quantity: str, price: str) -> Column:
    """Return quantity times price, or null if either is null or the product overflows."""
    return expr(f"try_cast(({quantity}) * ({price}) AS {AMOUNT_TYPE})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0 or null."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def percent_change(current: str, previous: str) -> Column:
    """Return the signed percentage change, or null if the previous value is zero or null."""
    return expr(
        f"try_divide(double(({current}) - ({previous})), double({previous})) * 100"
    )


def exceeds_mean(value: str, total: str, count: str, factor: float) -> Column:
    """Check ``value > factor * total / count``, avoiding division so the comparison is exact."""
    return expr(f"({value}) * CAST({count} AS decimal(9,0)) > {factor}BD * ({total})")
