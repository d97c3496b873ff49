"""Exact corpus token statistics, computed from a histogram of tokenized document lengths."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from tillhouse.llm.kernels import map_arrow_slices, sanitize_text
from tillhouse.llm.tokenizer import BroadcastTokenizer
from tillhouse.operators.ranking import with_running_sums
from tillhouse.sources.scratch import materialize


def length_histogram(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Count ``documents`` by ``length`` in tokens; null and empty texts have length 0.

    This is the only pass over the texts. Histograms of several corpora can be combined by union.
    """

    def count_tokens(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"length": tokenizer.encoder.encode(texts).value_lengths()}
        )

    lengths_df = map_arrow_slices(
        docs.select(sanitize_text().alias("text")), count_tokens, "length int"
    )
    return materialize(lengths_df.groupBy("length").agg(expr("count(*) AS documents")))


def context_limits(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute the effect of truncating every document at each ``context_limit``.

    Returns one row per value in ``limits`` (by default, 0 through the maximum length), or no rows
    for an empty corpus. Each row has the number of ``documents`` of exactly that length, the number
    truncated (``documents_cut``), the fraction left intact (``share_whole``), the tokens retained
    (``truncated_tokens``) and dropped (``tokens_lost``), and the corpus-wide ``total_documents``
    and ``total_tokens``.
    """
    spark = histogram.sparkSession
    if limits is None:
        limits_df = spark.range(
            histogram.selectExpr("coalesce(max(length) + 1, 0)").first()[0]
        )
    else:
        limits_df = spark.createDataFrame(
            pa.table({"id": pa.array(limits, pa.int64())})
        )
    counts_df = histogram.selectExpr("bigint(length)", "documents", "false AS wanted")
    counts_df = counts_df.union(limits_df.selectExpr("id", "0", "true")).groupBy(
        "length"
    )
    counts_df = counts_df.agg(
        expr("sum(documents) AS documents"), expr("any(wanted) AS wanted")
    )
    sum_exprs = {"docs": "documents", "tokens": "documents * length"}
    suffix_sums_df = with_running_sums(counts_df, ["-length"], sum_exprs)
    return suffix_sums_df.filter("wanted AND docs_total > 0").selectExpr(
        "length AS context_limit",
        "documents",
        "docs - documents AS documents_cut",
        "(docs_total - docs + documents) / docs_total AS share_whole",
        "tokens_total - tokens + docs * length AS truncated_tokens",
        "tokens - docs * length AS tokens_lost",
        "docs_total AS total_documents",
        "tokens_total AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact ``length`` quantile for each probability (``share``) from 0 to 1.

    The quantile is the smallest length that at least that fraction of documents do not exceed.
    """
    counts_df = histogram.groupBy("length").agg(expr("sum(documents) AS documents"))
    suffix_sums_df = with_running_sums(counts_df, ["-length"], {"docs": "documents"})
    decimal_probs = array(*(lit(Decimal(str(prob))) for prob in probabilities))
    exploded_df = suffix_sums_df.withColumn(
        "share", explode(decimal_probs.cast("array<decimal(16,15)>"))
    )
    rank_in_length = "greatest(ceil(share * docs_total), 1) - (docs_total - docs)"
    return exploded_df.filter(f"{rank_in_length} BETWEEN 1 AND documents").selectExpr(
        "double(share) AS share", "bigint(length) AS length"
    )
