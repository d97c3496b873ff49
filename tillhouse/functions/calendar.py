"""Retail calendar expressions. Arguments are column names or SQL expressions.

Timestamps have no time zone, and no function here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The months in each season, keyed by season scheme.
SEASONS = {
    "quarter": {
        "Winter": (1, 2, 3),
        "Spring": (4, 5, 6),
        "Summer": (7, 8, 9),
        "Fall": (10, 11, 12),
    },
    "meteorological": {
        "Winter": (12, 1, 2),
        "Spring": (3, 4, 5),
        "Summer": (6, 7, 8),
        "Fall": (9, 10, 11),
    },
}

# The fact table's partition key: the year of a yyyymmdd date id, or 0 for any other format.
SALE_YEAR_EXPR = "int(IF(date_id BETWEEN 10000000 AND 99999999, date_id DIV 10000, 0))"


def season(month: str, scheme: str = "quarter") -> Column:
    if scheme not in SEASONS:
        raise ValueError(
            f"unknown season scheme {scheme!r}; choose from {sorted(SEASONS)}"
        )
    cases = (
        f"WHEN {month} IN {months} THEN '{name}'"
        for name, months in SEASONS[scheme].items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def half_year(month: str) -> Column:
    """Return ``H1`` for January to June and ``H2`` for July to December."""
    return expr(f"CASE WHEN {month} <= 6 THEN 'H1' WHEN {month} > 6 THEN 'H2' END")


def weekday_indicator(date: str) -> Column:
    """Return ``E`` for Saturday and Sunday and ``W`` for weekdays."""
    return expr(f"CASE weekday({date}) >= 5 WHEN true THEN 'E' WHEN false THEN 'W' END")


def date_id(date: str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return expr(f"year({date}) * 10000L + month({date}) * 100 + day({date})")


def truncate_to_hour(timestamp: str) -> Column:
    return expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, floored to a whole number."""
    return expr(f"bigint(floor(CAST(({end}) - ({start}) AS decimal(20,6)) / 60))")
