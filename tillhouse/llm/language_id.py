"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of letter n-grams. Training vectors are
clustered per language so that each register and script gets its own centroid. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity
is too low.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct

from tillhouse.llm.fitting import k_means, sample_texts
from tillhouse.llm.kernels import (
    SMALL_SLICE_SIZE,
    lengths_to_bounds,
    apply_arrow_kernel,
    to_bytes,
    to_struct,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
# Reject a text that scores below this fraction of the expected cosine similarity for its length.
MIN_RELATIVE_SIMILARITY = 0.5

# N-grams of up to this many characters are hashed into 2 ** _FEATURE_BITS dimensions.
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Clusters with less than this fraction of a language's texts are dropped as outliers.
_MIN_CLUSTER_SHARE = 0.02
# Rare languages get fewer centroids, since one centroid per text would leave no spread to estimate.
_TEXTS_PER_CENTROID = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature IDF weights, plus the language, unit vector and spread of each centroid.

    A text of n letters is a noisy sample of its language, so its expected cosine similarity to the
    centroid is 1 / sqrt(1 + spread / n). Scaling the rejection threshold by this value avoids
    penalizing short texts.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray


def fit(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on at most ``sample_per_language`` full texts per ``lang`` value.

    Rows with no ID, no language or no letters are ignored. Raises ``ValueError`` if there are more
    than `MAX_LANGUAGES` distinct values, which bounds the size of the sample and the model.
    """
    labels = docs.selectExpr("doc_id", "string(lang) AS label")
    if labels.selectExpr("count(DISTINCT label)").first()[0] > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    sample = sample_texts(docs, labels, sample_per_language)
    vector_schema = "letters bigint, features array<int>, counts array<float>"
    vector = apply_arrow_kernel(
        _count_ngrams, vector_schema, sanitize_text(), size=SMALL_SLICE_SIZE
    )
    vectors = sample.select("label", "lot", vector.alias("v")).select(
        "label", "lot", "v.*"
    )
    vectors = materialize(vectors.filter("letters > 0"))

    doc_freq = np.zeros(2**_FEATURE_BITS)
    feature_counts = (
        vectors.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    features, counts = feature_counts.toArrow().columns
    doc_freq[features.to_numpy()] = counts.to_numpy()
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_freq))).astype(np.float32)

    clusters = vectors.groupBy("label").applyInArrow(
        lambda group: _fit_language_centroids(group, idf, centroids_per_language),
        "label string, centroid array<float>, spread double",
    )
    cluster_table = clusters.toArrow().sort_by("label")
    centroids = (
        pc.list_flatten(cluster_table["centroid"]).to_numpy().reshape(-1, len(idf))
    )
    return LanguageModel(
        idf,
        cluster_table["label"].to_pylist(),
        centroids.T.copy(),
        cluster_table["spread"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    Rejected texts are still labeled with the nearest language. Texts that are null or have no
    letters are labeled ``und``, score 0 and are rejected. An empty model labels every text ``und``
    and rejects only those that are null or have no letters.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_arrow_kernel(
        lambda texts: _classify(texts, broadcast_model.value, min_relative_similarity),
        "lang_pred string, score double, rejected boolean",
        sanitize_text(),
        size=SMALL_SLICE_SIZE,
    )
    return with_struct_fields(docs, prediction)


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving the input columns."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        identify_languages(nested_df, model, min_relative_similarity)
        .filter("NOT rejected")
        .select("row.*")
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the letter count, hashed n-gram features and feature counts of each text.

    Each run of non-letters collapses to one separator, and both ends of a text are padded with one.
    """
    code_points = np.frombuffer(
        to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    letters = _build_lowercase_table()[code_points]
    separator = np.zeros(1, np.uint32)
    for start, end in pairwise(
        lengths_to_bounds(pc.utf8_length(texts).to_numpy()).tolist()
    ):
        text = np.concatenate([separator, letters[start:end], separator])
        text = np.concatenate([separator, text[1:][(text[1:] | text[:-1]) != 0]])
        ngram_hashes = [text * _HASH_MULTIPLIER]
        for n in range(1, _MAX_NGRAM_LENGTH):
            prefixes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                ((prefixes ^ (prefixes >> 15)) + text[n:] + (n << 21))
                * _HASH_MULTIPLIER
            )
        ngram_hashes[0] = ngram_hashes[0][text != 0]
        features = (np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)).astype(
            np.uint16
        )
        features.sort(kind="stable")
        bounds = np.flatnonzero(np.diff(features, prepend=-1, append=-1))
        yield len(ngram_hashes[0]), features[bounds[:-1]], np.diff(bounds).astype(
            np.float32
        )


def _count_ngrams(texts: pa.Array) -> pa.StructArray:
    letter_counts, features, counts = map(pa.array, zip(*_extract_ngrams(texts)))
    return to_struct(
        letters=letter_counts,
        features=features.cast(pa.list_(pa.int32())),
        counts=counts,
    )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = counts * idf[features]
    return weights / np.sqrt(weights @ weights)


def _fit_language_centroids(samples: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    samples = samples.sort_by("lot")
    active_features = np.unique(pc.list_flatten(samples["features"]).to_numpy())
    points = np.zeros((len(samples), len(active_features)), np.float32)
    sparse_vectors = zip(samples["features"].to_numpy(), samples["counts"].to_numpy())
    for point, (features, counts) in zip(points, sparse_vectors):
        point[np.searchsorted(active_features, features)] = _normalized_tfidf(
            features, counts, idf
        )

    centres = k_means(points, max(1, min(k, len(points) // _TEXTS_PER_CENTROID)))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    cluster_sizes = np.bincount(
        (points @ centres.T).argmax(axis=1), minlength=len(centres)
    )
    centres = centres[
        cluster_sizes >= min(_MIN_CLUSTER_SHARE * len(points), cluster_sizes.max())
    ]
    cosines = (points @ centres.T).max(axis=1).clip(1e-3, 1)
    spread = np.median(samples["letters"].to_numpy() * (1 / cosines**2 - 1))

    centroids = np.zeros((len(centres), len(idf)), np.float32)
    centroids[:, active_features] = centres
    return pa.table(
        {
            "label": samples["label"][: len(centres)],
            "centroid": list(centroids),
            "spread": np.full(len(centres), spread, np.float64),
        }
    )


def _classify(
    texts: pa.Array, model: LanguageModel, min_relative_similarity: float
) -> pa.StructArray:
    predictions = []
    for letter_count, features, counts in _extract_ngrams(texts):
        if not letter_count or not model.languages:
            predictions.append((UNDETERMINED_LANGUAGE, 0.0, not letter_count))
            continue
        cosines = _normalized_tfidf(features, counts, model.idf) @ model.centroids.take(
            features, 0
        )
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        expected = (1 + model.spreads[nearest] / letter_count) ** -0.5
        predictions.append(
            (
                model.languages[nearest],
                cosine,
                cosine < min_relative_similarity * expected,
            )
        )
    language, score, rejected = map(pa.array, zip(*predictions))
    return to_struct(lang_pred=language, score=score, rejected=rejected)
