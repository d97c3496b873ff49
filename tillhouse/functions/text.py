"""Parsers for unvalidated string columns. Malformed input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

from tillhouse.schemas import PRICE_TYPE

INVALID_STORE_ID = -1

# Padding is any character up to U+0020; a no-break space does not count as padding.
PADDING_PATTERN = r"[\x00-\x20]"
_TRIMMED_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"

_NUMBER_PATTERN = rf"^{PADDING_PATTERN}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){PADDING_PATTERN}*+\z"
# Matches zero with any exponent, or any number with a negative exponent of six or more digits.
_ZERO_OR_UNDERFLOW_PATTERN = r"^[+-]?[0.]++[eE]|[eE]-0*+\d{6}"


def trimmed(column: str) -> Column:
    """Strip leading and trailing padding."""
    return regexp_extract(column, _TRIMMED_PATTERN, 0)


def integer(column: str, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits, with optional sign and padding, as an integer that fits ``sql_type``."""
    # Spark's cast follows the same rule, except that it also treats DEL as padding.
    return expr(
        rf"IF(contains({column}, '\u007F'), NULL, try_cast({column} AS {sql_type}))"
    )


def price(column: str) -> Column:
    """Parse a decimal, ignoring any ``$`` and rounding half away from zero to two places."""
    number = f"regexp_extract(replace({column}, '$'), r'{_NUMBER_PATTERN}', 1)"
    return expr(
        f"try_cast(IF({number} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', '0', {number}) AS {PRICE_TYPE})"
    )


def store_id(column: str) -> Column:
    """Parse the digits as a 32-bit integer (``S-2`` is 2), falling back to `INVALID_STORE_ID`."""
    digits = f"regexp_replace({column}, '[^0-9]+', '')"
    return expr(f"bigint(coalesce(try_cast({digits} AS int), {INVALID_STORE_ID}))")
