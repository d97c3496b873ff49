"""Toxicity scoring based on the density of weighted lexicon terms in normalized text.

A single Aho-Corasick automaton matches all terms and exception phrases in one pass, and terms
inside an exception are ignored. The lexicon can be handwritten or learned from labeled data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tillhouse.llm.fitting import sample_texts
from tillhouse.llm.folding import folded_words
from tillhouse.llm.kernels import (
    SMALL_SLICE_SIZE,
    run_indices,
    apply_arrow_kernel,
    map_arrow_slices,
    sanitize_text,
)
from tillhouse.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
# Smoothing added to the word count, so one match in a very short text doesn't saturate the score.
LENGTH_PADDING = 100

SAMPLE_PER_LABEL = 10_000
MAX_TERMS = 50_000
# Minimum ratio of a learned term's frequency in toxic texts to its frequency in clean texts.
MIN_LIFT = 15
# Minimum number of distinct contexts (pairs of adjacent words) for a learned term or exception.
MIN_CONTEXTS = 3
_STEM_LENGTHS = (5, 7)
_MAX_TERM_LENGTH = 64
# Interpolation factor for the threshold between the mean densities of clean (0) and toxic (1) texts.
# It is below the midpoint because unseen texts contain fewer learned terms than the training texts.
_THRESHOLD_POSITION = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``idiot*``), plus exception phrases that suppress them.

    Entries are normalized the same way as texts. A text whose weight per word equals
    ``toxic_density`` scores exactly `TOXICITY_THRESHOLD`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    toxic_density: float = 0.005

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = sorted(self.weights.items(), key=lambda item: item[1])
        for phrase, weight in [*terms, *((phrase, None) for phrase in self.exceptions)]:
            if words := folded_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def hits(self, padded_text: str) -> dict[int, float]:
        """Return the highest weight matched at each start offset, ignoring terms inside exceptions.

        ``padded_text`` must consist of normalized words, separated and surrounded by spaces.
        """
        if not len(self._automaton):
            return {}
        matches = self._automaton.iter(padded_text)
        spans = [(end + 1 - length, end, weight) for end, (length, weight) in matches]
        hits, exception_end = {}, -1
        for start, end, weight in sorted(spans, key=lambda span: (span[0], -span[1])):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[start] = max(weight, hits.get(start, 0))
        return hits

    def density(self, text: str) -> float:
        words = folded_words(text)
        return sum(self.hits(_join_padded(words)).values()) / (
            len(words) + LENGTH_PADDING
        )


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``: 1 at or above `TOXICITY_THRESHOLD`, else 0.

    The score increases with term density. It is 0 for null or empty texts and texts with no match.
    """
    scored_df = docs.withColumn("score", _toxicity_score(docs.sparkSession, lexicon))
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that score below `TOXICITY_THRESHOLD`, preserving all columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, lexicon) < TOXICITY_THRESHOLD)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Fit terms, exceptions and the threshold on at most ``sample_per_label`` texts per class.

    ``labels`` needs ``doc_id`` and ``toxic``; labels other than 0 and 1 are ignored. Terms are
    counted by distinct context, so many near duplicates of one toxic text don't cause its ordinary
    words to be learned as toxic. If either class is missing, the lexicon is empty and flags nothing.
    """
    labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    sample_df = sample_texts(docs, labels, sample_per_label)
    sample_df = materialize(sample_df.select(sanitize_text().alias("text"), "label"))

    words_df = _count_contexts(
        map_arrow_slices(
            sample_df, _extract_word_contexts, _CONTEXTS_SCHEMA, SMALL_SLICE_SIZE
        )
    )
    words_df = materialize(words_df.filter(f"length(term) <= {_MAX_TERM_LENGTH}"))
    toxic_total, clean_total = words_df.selectExpr("sum(toxic)", "sum(clean)").first()
    if not toxic_total or not clean_total:
        return Lexicon({})
    lift = expr(f"toxic * {clean_total / toxic_total!r}D / (clean + 1)")

    stem_exprs = (
        f"IF(length(term) >= {n}, concat(left(term, {n}), '*'), NULL)"
        for n in _STEM_LENGTHS
    )
    term_variants = expr(
        f"explode(array_compact(array(term, {', '.join(stem_exprs)})))"
    )
    terms_df = words_df.withColumn("term", term_variants).groupBy("term")
    terms_df = terms_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_terms_df = terms_df.filter(
        (col("toxic") >= MIN_CONTEXTS) & (lift >= MIN_LIFT)
    )
    top_terms_df = toxic_terms_df.orderBy(desc("toxic"), "term").limit(max_terms)
    lexicon = Lexicon(
        dict(top_terms_df.select("term", lift / (lift + MIN_LIFT)).collect())
    )

    phrases_df = _count_contexts(
        map_arrow_slices(
            sample_df,
            lambda *cols: _extract_match_contexts(*cols, lexicon),
            _CONTEXTS_SCHEMA,
        )
    )
    benign_df = phrases_df.filter((col("clean") >= MIN_CONTEXTS) & (lift <= 1))
    exceptions_df = (
        benign_df.orderBy(desc("clean"), "term").limit(max_terms).select("term")
    )
    lexicon = replace(
        lexicon, exceptions=[phrase for (phrase,) in exceptions_df.collect()]
    )

    densities_df = sample_df.select(
        "label", _toxic_term_density(docs.sparkSession, lexicon).alias("density")
    )
    class_means = dict(densities_df.groupBy("label").avg("density").collect())
    if class_means[1] <= class_means[0]:
        return Lexicon({})
    return replace(
        lexicon,
        toxic_density=class_means[0]
        + _THRESHOLD_POSITION * (class_means[1] - class_means[0]),
    )


def _join_padded(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _toxic_term_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_lexicon.value.density, texts.to_pylist()), pa.float64()
        )

    return apply_arrow_kernel(kernel, "double", sanitize_text())


def _toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Column:
    return 1 - F.pow(
        lit(1 - TOXICITY_THRESHOLD),
        _toxic_term_density(spark, lexicon) / lexicon.toxic_density,
    )


_CONTEXTS_SCHEMA = "term string, context bigint, label int"


def _count_contexts(contexts_df: DataFrame) -> DataFrame:
    count_exprs = (
        expr("count_if(label = 1) AS toxic"),
        expr("count_if(label = 0) AS clean"),
    )
    return contexts_df.distinct().groupBy("term").agg(*count_exprs)


def _hash_texts(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, map(str.encode, texts)), np.int64)


def _extract_word_contexts(texts: pa.Array, labels: pa.Array) -> pa.RecordBatch:
    """Return each word with its label and a context hash of the previous and next words."""
    word_lists = pa.array([["", *folded_words(text), ""] for text in texts.to_pylist()])
    words = word_lists.values.dictionary_encode()
    hashes = _hash_texts(words.dictionary.to_pylist())[words.indices]
    columns = {
        "term": word_lists.values,
        "context": 3 * np.roll(hashes, 1) + np.roll(hashes, -1),
        "label": labels.take(run_indices(word_lists.value_lengths().to_numpy())),
    }
    return pa.record_batch(columns).filter(words.indices.to_numpy() > 0)


def _extract_match_contexts(
    texts: pa.Array, labels: pa.Array, lexicon: Lexicon
) -> pa.RecordBatch:
    """Return each matched word and its two bigrams, with a hash of the surrounding trigram."""
    phrases, contexts, row_indices = [], [], []
    for row_idx, words in enumerate(map(folded_words, texts.to_pylist())):
        word_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        for idx in word_offsets.searchsorted(list(lexicon.hits(_join_padded(words)))):
            prev_idx = max(idx - 1, 0)
            for phrase in (
                words[idx : idx + 1],
                words[prev_idx : idx + 1],
                words[idx : idx + 2],
            ):
                if max(map(len, phrase)) <= _MAX_TERM_LENGTH:
                    phrases.append(" ".join(phrase))
                    contexts.append(_join_padded(words[prev_idx : idx + 2]))
                    row_indices.append(row_idx)
    terms = pa.array(phrases, pa.string())
    labels = labels.take(np.array(row_indices, np.int64))
    return pa.record_batch(
        {"term": terms, "context": _hash_texts(contexts), "label": labels}
    )
