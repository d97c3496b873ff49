"""Test text parsers against pure Python reference implementations. Malformed input is synthetic."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.tables import create_df, collect_rows
from tillhouse.functions import calendar, text
from tillhouse.operators import cleanse

PADDING_CHARS = "".join(map(chr, range(0x21)))


def generate_random_strings(alphabet: list[str], max_tokens: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_tokens)))
        for _ in range(3000)
    ]


NUMBER_STRINGS = [
    *generate_random_strings(
        [
            *"0001259",
            "99999",
            *"+-.eE$ \t\r,dfL",
            "\x00",
            "\x7f",
            "\x85",
            " ",
            "\u0663",
        ],
        6,
    ),
    *(
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ),
    *(
        "0" * 60 + "7",
        "0." + "0" * 60 + "9",
        "99999999.994",
        "99999999.995",
        "NaN",
        "Infinity",
    ),
    *("0e50", "1e-999999999", "1e999999999", "0.001e10", "7\n", "0x10", "1_000"),
]


def reference_parse_integer(value: str, bits: int) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+", value := value.strip(PADDING_CHARS)):
        return None
    return int(value) if -(2**bits) <= int(value) < 2**bits else None


def plain_price(value: str) -> Decimal | None:
    pattern = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?"
    if not (
        match := re.fullmatch(pattern, value.replace("$", "").strip(PADDING_CHARS))
    ):
        return None
    unrounded = Decimal(match[1]).scaleb(max(-999, min(999, int(match[2] or 0))))
    if abs(unrounded) >= Decimal("99999999.995"):
        return None
    return unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_store_id(value: str) -> int:
    store_id = reference_parse_integer(re.sub("[^0-9]", "", value), 31)
    return -1 if store_id is None else store_id


@pytest.mark.parametrize(
    ("parser", "rule", "for_null"),
    [
        (text.trimmed, lambda value: value.strip(PADDING_CHARS), None),
        (text.integer, lambda value: reference_parse_integer(value, 63), None),
        (
            lambda col_name: text.integer(col_name, "int"),
            lambda value: reference_parse_integer(value, 31),
            None,
        ),
        (text.price, plain_price, None),
        (text.store_id, plain_store_id, -1),
    ],
    ids=["trimmed", "id", "quantity", "price", "store id"],
)
def test_parser_matches_reference(spark, parser, rule, for_null):
    values_df = create_df(
        spark, [(value,) for value in [*NUMBER_STRINGS, None]], value="string"
    )
    parsed = dict(collect_rows(values_df.select("value", parser("value"))))
    assert parsed == {None: for_null} | {value: rule(value) for value in NUMBER_STRINGS}


def reference_parse_timestamp(value: str, lenient: bool) -> datetime | None:
    pattern = r"([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4})"
    if not (match := re.match(pattern, value.strip(PADDING_CHARS))):
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        if not lenient:
            return datetime(year, month, day, hour, minute)
        # The calendar repeats every 400 years, so do the arithmetic in a year datetime supports.
        year, month = divmod(year * 12 + month - 1, 12)
        proxy_year = 2000 + year % 400
        ts = datetime(proxy_year, month + 1, 1) + timedelta(
            day - 1, hours=hour, minutes=minute
        )
        return ts.replace(year=ts.year - proxy_year + year)
    except ValueError:
        return None


@pytest.mark.parametrize("lenient", [True, False])
def test_parse_order_dates_matches_reference(spark, lenient):
    rng = random.Random(5)
    token_choices = [
        ["", "", " ", "\t", "x"],
        ["0/", "1/", "2/", "3/", "10/", "12/", "13/", "9999/", "00003/"],
        ["0/", "1/", "9/", "29/", "31/", "32/", "366/", "9999/"],
        ["0", "1", "25", "1582", "1900", "2024", "2025", "9999", "20255"],
        [" ", " ", "   ", "\t"],
        ["0:", "2:", "23:", "24:", "8760:"],
        ["0", "30", "59", "60", "123456", ""],
        ["", ":45", " PM", "\nmore"],
    ]
    date_strings = ["".join(map(rng.choice, token_choices)) for _ in range(5000)] + [
        "3/9/2025 2:30"
    ]
    lines_df = create_df(
        spark, [(value,) for value in date_strings], order_date="string"
    )
    parsed = dict(collect_rows(cleanse.parse_order_dates(lines_df, lenient)))
    assert parsed == {
        value: reference_parse_timestamp(value, lenient) for value in date_strings
    }


def test_season_schemes_differ_by_a_month(spark):
    months_df = spark.range(1, 13).toDF("month")
    for scheme, expected_initials in {
        "quarter": "WWWSSSSSSFFF",
        "meteorological": "WWSSSSSSFFFW",
    }.items():
        seasons = collect_rows(cleanse.with_season(months_df, scheme))
        assert "".join(season[0] for _, season in seasons) == expected_initials
    with pytest.raises(ValueError, match="lunar"):
        calendar.season("month", "lunar")
