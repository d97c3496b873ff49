"""Shared model-fitting utilities: bounded deterministic sampling and k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, xxhash64

# Expected number of candidate ids, as a multiple of the requested sample size.
_OVERSAMPLING_FACTOR = 2
_KMEANS_ITERATIONS = 12


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample up to ``per_label`` distinct texts per ``label``, with a pseudo-random key ``lot``.

    ``labels`` has ``doc_id`` and a low-cardinality ``label``; nulls are skipped. Ids are sampled
    first, by hash, and prefiltered so that only likely candidates are shuffled. Each id contributes
    one untruncated text, and duplicate texts count once.
    """
    hashed_ids = labels.dropna().selectExpr(
        "*", "xxhash64(doc_id) / pow(2, 64) + 0.5 AS lot"
    )
    ids_with_counts = hashed_ids.join(
        broadcast(hashed_ids.groupBy("label").count()), "label"
    )
    candidates = ids_with_counts.filter(
        f"lot * count < {_OVERSAMPLING_FACTOR * per_label + 50}"
    ).groupBy("label")
    bottom_k = expr(
        f"slice(sort_array(collect_set(struct(lot, doc_id))), 1, {per_label:d})"
    )
    sampled_ids = candidates.agg(explode(bottom_k["doc_id"]).alias("doc_id"))
    sampled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_ids), "doc_id")
    )
    texts = sampled_docs.groupBy("label", "doc_id").agg(F.min("text").alias("text"))
    return texts.select("label", "text").distinct().withColumn("lot", xxhash64("text"))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances minus each point's squared norm.

    Omitting the norm does not change how the centres rank for a point.
    """
    return np.einsum("ij,ij->i", centres, centres) - 2 * (points @ centres.T)


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centres by Lloyd's algorithm, seeded with the first pre-shuffled points."""
    centres = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = squared_distances(points, centres).argmin(axis=1)
        centres = np.stack(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centres
