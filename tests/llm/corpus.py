"""Small test corpora. All texts, languages and malformed characters are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import materialize

SYLLABLES = {
    "aa": "the ing er an wh ou st ly ed in".split(),
    "bb": "sch ung ein keit ö ü ach tz ge ver".split(),
    "cc": "eau é oi que ç ment ier è le aux".split(),
}

# Added to every test table to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = """block count digest group_size holder ids key label leader length may_match node offset
    folder predicted rank rejected result row row_hash row_no salt salts Score shared size word
    with.dot""".split()


def generate_text(seed: object, words: int = 120, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(words)
    )
    return "".join(
        "".join(word) + rng.choice([" "] * 8 + [", ", ".\n"]) for word in word_syllables
    )


LONG_TEXT = generate_text("long", 40_000)

# Nulls, blank texts, duplicate ids and rows, unusual characters and a long text.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE"),
    (6, "Écho  ÉCHO\u00a0x \u3000 y\x1cz İ 中文 🙂 e\u0301 \x00"),
    (7, "écho  écho\u00a0x \u3000 y\x1cz İ 中文 🙂 e\u0301 \x00"),
    (8, "it's  <|endoftext|>  they'll ''s 1234 !?  \n\n x  "),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (9, generate_text("same id")),
    (None, generate_text("no id")),
    (None, generate_text(9)),
    (-(2**63), "12345 ... 678"),
    (2**63 - 1, "x" * 20_000),
    (10, LONG_TEXT),
    (11, LONG_TEXT[:-5] + "other"),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Materialize `rows` as a multi-file table with `CONFLICTING_COLUMNS` added."""
    records = [dict(zip(column_types, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    extra_columns = (
        f"'mine' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in column_types
    )
    return materialize(df.selectExpr("*", *extra_columns).repartition(3))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def sort_expected_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort expected rows in the same order as `tests.tables.collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
