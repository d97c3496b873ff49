"""Exact deduplication by progressive filtering, using only built-in Spark functions.

Documents are grouped by length, then by a prefix hash, and only the remaining duplicate candidates
are normalised and hashed in full. Texts are duplicates if they are identical after lower-casing
A to Z. In each duplicate group, the row with the largest ``doc_id`` is kept; a null id sorts as
the smallest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.sieve import flag_possible_matches
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

PREFIX_LENGTH = 128


def normalize_text(text: Column) -> Column:
    """Normalise text for comparison: lower-case A to Z and replace null with an empty string."""
    text = coalesce(text, lit(""))
    # On pure ASCII, `lower` is equivalent to `translate` and much faster.
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH, **extra_columns: Column
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, and ``kept``.

    ``extra_columns`` are additional named expressions over ``docs`` to include in the result. Rows
    with the same id and text each count towards the group size and get the same result. Document
    text is not shuffled.
    """
    hashed_df = _with_digests(
        docs, struct("doc_id", *_alias_columns(extra_columns)), prefix_length
    )
    hashed_df = materialize(hashed_df.select("row", "digest"))
    unique_df = hashed_df.filter("digest IS NULL").selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS size"
    )
    candidates = hashed_df.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        expr("max(row.doc_id) AS keep_id"), expr("count(*) AS size")
    )
    grouped_df = lookup(candidates, groups, "digest", "inner", spread_by=["row.doc_id"])
    return unique_df.unionByName(grouped_df.drop("digest")).select(
        "row.doc_id",
        "keep_id",
        expr("size AS group_size"),
        expr("row.doc_id <=> keep_id AS kept"),
        *_alias_columns({name: col("row")[name] for name in extra_columns}),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns.

    Only duplicate candidates are shuffled, and partial aggregation first reduces each duplicate
    group to one row per task.
    """
    hashed_df = _with_digests(docs, struct("*"), prefix_length)
    deduplicated = hashed_df.filter("may_match").groupBy("digest")
    deduplicated = deduplicated.agg(expr("max_by(row, struct(row.doc_id)) AS row"))
    return (
        hashed_df.filter("NOT may_match")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _with_digests(docs: DataFrame, row: Column, prefix_length: int) -> DataFrame:
    """Return each ``row`` with a ``may_match`` flag and, if flagged, a full-text ``digest``."""
    text = coalesce(col("text").cast("string"), lit(""))
    length = octet_length(text)
    keyed_df = docs.select(
        row.alias("row"),
        text.alias("text"),
        length.alias("length"),
        xxhash64(length, normalize_text(substring(text, 1, prefix_length))).alias(
            "outline"
        ),
    )
    blocking_keys = materialize(keyed_df.select("length", "outline"))
    length_matches = lookup(
        blocking_keys,
        _find_duplicate_keys(blocking_keys, "length"),
        "length",
        "left_semi",
        spread_by=["outline"],
    )
    duplicate_prefixes = materialize(_find_duplicate_keys(length_matches, "outline"))
    digest = unhex(sha2(normalize_text(col("text")), 256))
    flagged_df = flag_possible_matches(keyed_df, duplicate_prefixes, "outline")
    return flagged_df.select(
        "row", "may_match", when(col("may_match"), digest).alias("digest")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1").select(key)
