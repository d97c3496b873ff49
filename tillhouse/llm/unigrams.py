"""Exact word counts and an add-one smoothed unigram score, the baseline for richer models."""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from tillhouse.llm.kernels import (
    apply_arrow_kernel,
    map_arrow_slices,
    to_lists,
    to_struct,
    sanitize_text,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# End-of-text marker. It cannot collide with a real word because words are lowercased.
END_TOKEN = "END"
# Limits on the frequent, short words whose counts are broadcast. Other words are looked up by join.
MAX_FREQUENT_WORDS = 2**17
_MAX_FREQUENT_WORD_LENGTH = 64


def tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return a flat token array with per-text offsets.

    Each text is split on ASCII whitespace, with A-Z lowercased and `END_TOKEN` appended.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.values.dictionary_encode(), token_lists.offsets.to_numpy()


@dataclass(frozen=True)
class Vocabulary:
    """The materialized ``count`` per ``word``, with the total token and distinct word counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> Vocabulary:
    """Count the tokens in all documents, pre-aggregating each Arrow slice before the shuffle."""

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        words, _ = tokens(texts)
        return pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.indices)}
        )

    partial_counts_df = map_arrow_slices(
        docs.select(sanitize_text().alias("text")),
        count_batch,
        "word string, count bigint",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    return Vocabulary(
        counts_df, *counts_df.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    )


def score_words(
    docs: DataFrame, vocabulary: Vocabulary, **extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and ``base_score`` per row.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the row's tokens; an empty text
    has only `END_TOKEN`. ``extra_cols`` are named expressions over ``docs`` to add to the output.
    """
    short_words_df = vocabulary.counts.filter(
        f"octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    )
    frequent_words = (
        short_words_df.orderBy(desc("count"), "word")
        .limit(MAX_FREQUENT_WORDS)
        .toArrow()
    )
    broadcast_words = docs.sparkSession.sparkContext.broadcast(frequent_words)
    partial_scores = apply_arrow_kernel(
        lambda texts: _score_frequent_words(texts, broadcast_words.value),
        "tokens int, gain double, rare array<string>",
        sanitize_text(),
    )
    row_struct = struct(
        "doc_id", *(column.alias(name) for name, column in extra_cols.items())
    )
    rows_df = docs.select(row_struct.alias("row"), partial_scores.alias("sums")).select(
        "row", "sums.*"
    )
    # Materialize so that row_no is a stable, unique key regardless of doc_id values or task retries.
    rows_df = materialize(rows_df.withColumn("row_no", monotonically_increasing_id()))

    rare_words_df = rows_df.select("row_no", explode("rare").alias("word"))
    sample_df = rare_words_df.filter("xxhash64(row_no) % 64 = 0")
    matched_df = lookup(
        rare_words_df,
        vocabulary.counts,
        "word",
        "inner",
        traffic=sample_df,
        spread_by=["row_no"],
    )
    rare_scores_df = matched_df.groupBy("row_no").agg(
        expr("count(*) AS rare_known"), expr("sum(log10(count + 1)) AS rare_gain")
    )
    log_denominator = log10(vocabulary.tokens + vocabulary.distinct + 1)
    rows_df = rows_df.selectExpr(
        "row", "row_no", "tokens", "gain", "tokens - size(rare) AS known"
    )
    return rows_df.join(rare_scores_df.hint("merge"), "row_no", "left").select(
        "row.doc_id",
        expr("bigint(tokens) AS n_tokens"),
        expr("known + coalesce(rare_known, 0) AS n_known"),
        expr(
            f"gain + coalesce(rare_gain, 0) - tokens * {log_denominator!r}D AS base_score"
        ),
        *(col("row")[name].alias(name) for name in extra_cols),
    )


def _score_frequent_words(texts: pa.Array, frequent_words: pa.Table) -> pa.StructArray:
    words, offsets = tokens(texts)
    counts = frequent_words["count"].take(
        pc.index_in(words.dictionary, frequent_words["word"])
    )
    log_counts = np.log10(counts.fill_null(0).to_numpy() + 1)[words.indices.to_numpy()]
    rare_indices = np.flatnonzero(log_counts == 0)
    return to_struct(
        tokens=np.diff(offsets),
        gain=np.add.reduceat(log_counts, offsets[:-1]),
        rare=to_lists(
            words.take(rare_indices).dictionary_decode(),
            np.searchsorted(rare_indices, offsets),
        ),
    )
