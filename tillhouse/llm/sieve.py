"""Bloom-style join prefilter that avoids shuffling the text of rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

# Maximum number of 64-bit words in the bitmap. Only nonzero words are broadcast.
SIEVE_WORDS = 2**22


def flag_possible_matches(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``, which is always true if the 64-bit hash ``key`` is in ``keys_df``.

    The hashes in ``keys_df`` are aggregated into a bounded-size bitmap, which is broadcast. A false
    positive only sends a row through the caller's exact match. False positives are rare up to tens
    of millions of hashes; at a billion, nearly every row is flagged.
    """
    word_index = expr(f"pmod(shiftright({key}, 6), {SIEVE_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    joined_df = rows.join(broadcast(bitmap_df), word_index == col("sieve_word"), "left")
    may_match = coalesce("sieve_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.withColumn("may_match", may_match).drop("sieve_word", "sieve_bits")
