"""Near-duplicate detection for embeddings, using an inverted multi-index and exact verification.

Each distinct vector is assigned to its nearest index cell and probes the next nearest ones. The
probe depth is tuned to a target recall, which is checked against brute force before the search.
Candidate pairs are verified by double-precision cosine similarity, so there are no false positives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.kernels import (
    lengths_to_bounds,
    run_indices,
    apply_arrow_kernel,
    map_arrow_slices,
    positions_in_runs,
    to_lists,
)
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.operators.graph import union_find, with_component_roots
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

COSINE_THRESHOLD = 0.98
TARGET_RECALL = 0.99
SAMPLE_SIZE = 16_384
# Number of extra vectors held out of training to tune the probe depth and measure recall.
RECALL_QUERIES = 512
# Target number of vectors per label in each cell, which sets the index resolution.
CELL_SIZE = 64
# Approximate maximum side of the tiles in which a cell's assigned and probing vectors are compared.
TILE_SIDE = 1_024
_SAMPLES_PER_CENTROID = 8
# Sampled vectors with similarity of at least the threshold minus this margin count as one cluster.
_DENSE_CLUSTER_MARGIN = 0.06


@dataclass(frozen=True)
class SearchConfig:
    """The index, the number of cells probed per vector, and the cosine similarity threshold.

    ``recall`` is the measured fraction of true matches found, or None if the queries had none.
    """

    index: MultiIndex
    depth: int
    threshold: float
    recall: float | None = None


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` for each row.

    Rows match if they have the same ``label`` and the cosine similarity of their ``embedding`` is
    at least ``threshold``. Each connected component is identified by its smallest id, and that row
    is kept. The index is trained on at most ``sample_size`` vectors, but every vector is indexed.
    ``recall`` is the value of `SearchConfig.recall`.

    A row matches nothing if its label is null, or its vector is null, empty or zero, or contains a
    null or non-finite value. Vectors of different lengths never match. Duplicate rows match each
    other, and null ids are ignored when choosing a component id. A table of all matching pairs is
    never materialised.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("threshold and target_recall must lie in (0, 1]")
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    digest = struct(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    keyed_df = embeddings.select(
        "vec_id", "label", "embedding", when(is_valid, digest).alias("key")
    )
    valid_df = keyed_df.filter("key IS NOT NULL")
    vectors = valid_df.groupBy("key", "label", "embedding").agg(
        expr("count(*) AS copies")
    )
    vectors = materialize(vectors.withColumn("node", monotonically_increasing_id()))

    config = plan_search(vectors, threshold, target_recall, sample_size)
    matches = materialize(_verify_candidates(vectors, config))
    degrees = matches.groupBy("node").agg(expr("sum(links) AS links"))
    nodes = vectors.select("key", "node", "copies").join(
        degrees.hint("merge"), "node", "left"
    )
    nodes = nodes.selectExpr(
        "key", "node", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = lookup(
        valid_df.select("vec_id", "key"), nodes, "key", "inner", spread_by=["vec_id"]
    )

    edges = matches.filter("node <> centre").selectExpr("node AS a", "centre AS b")
    members_with_roots = with_component_roots(materialize(members.drop("key")), edges)
    components = members_with_roots.groupBy("leader").agg(
        expr("min(vec_id) AS component_id")
    )
    clustered_df = lookup(
        members_with_roots, components, "leader", "inner", spread_by=["vec_id"]
    )
    invalid_df = keyed_df.filter("key IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        clustered_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumns(
            {
                "kept": expr("vec_id <=> component_id"),
                "recall": lit(config.recall).cast("double"),
            }
        )
    )


def plan_search(
    vectors: DataFrame, threshold: float, target_recall: float, sample_size: int
) -> SearchConfig:
    """Fit the index and tune the probe depth to reach the target recall.

    The initial depth is calibrated on synthetic neighbours exactly at the threshold. It then
    doubles while recall on the true matches of sampled vectors is below the target. Both steps use
    held-out vectors: a training vector pulls a centroid towards itself, so its neighbours are
    easier to find than those of the rest of the table.
    """
    max_label_count = (
        vectors.groupBy("label")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    if max_label_count < 2:
        return SearchConfig(MultiIndex.fit(np.ones((1, 2)), 1), 1, threshold)
    num_centroids = max(
        1,
        min(
            ceil(sqrt(max_label_count / CELL_SIZE)),
            sample_size // _SAMPLES_PER_CENTROID,
        ),
    )
    vectors_with_space = vectors.selectExpr(
        "embedding", "xxhash64(label, size(embedding)) AS space", "key"
    )
    train_size = min(sample_size, RECALL_QUERIES + CELL_SIZE * num_centroids)
    sample = (
        vectors_with_space.orderBy("key").limit(RECALL_QUERIES + train_size).toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    points = _normalize_vectors(
        embeddings, max(2, np.bincount(embeddings.value_lengths()).argmax())
    )

    num_held_out = min(RECALL_QUERIES, max(len(points) // 2, len(points) - train_size))
    index = MultiIndex.fit(
        _drop_close_points(points[num_held_out:], threshold), num_centroids
    )
    held_out_points = _drop_close_points(points[:num_held_out], threshold)
    queries = np.resize(held_out_points, (4 * RECALL_QUERIES, index.dimensions))
    depth = index.depth_for(
        queries, _generate_neighbours(queries, threshold), target_recall
    )
    config = SearchConfig(index, depth, threshold)
    while True:
        recall = _measure_recall(
            vectors_with_space.drop("key"), sample[:num_held_out], config
        )
        if recall is None or recall >= target_recall or config.depth >= index.cells:
            return replace(config, recall=recall)
        config = replace(config, depth=2 * config.depth)


def _normalize_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise valid vectors, then zero-pad or truncate them to ``dimensions``."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(float)
    starts = lengths_to_bounds(lengths)[:-1]
    row_idx = run_indices(lengths)
    col_idx = positions_in_runs(lengths)
    values /= np.maximum.reduceat(abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    points = np.zeros((len(lengths), dimensions))
    in_bounds = col_idx < dimensions
    points[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return points


def _drop_close_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop points close to an earlier one; extra centroids would only split a dense cluster."""
    keep_masks = []
    for start in range(0, len(points), 256):
        is_close = (
            points[start : start + 256] @ points[: start + 256].T
            >= threshold - _DENSE_CLUSTER_MARGIN
        )
        keep_masks.append(~np.tril(is_close, start - 1).any(axis=1))
    return points[np.concatenate(keep_masks)]


def _generate_neighbours(points: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = np.random.default_rng(0).normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * points + sqrt(1 - cosine**2) * orthogonal


def _measure_recall(
    vectors: DataFrame, sample: pa.Table, config: SearchConfig
) -> float | None:
    """Measure search recall for the sample against a brute-force scan of all vectors."""
    index, depth = config.index, config.depth
    queries = _normalize_vectors(sample["embedding"].combine_chunks(), index.dimensions)
    query_spaces = sample["space"].to_numpy()
    query_cells = index.nearest_cells(queries, depth)

    def count_matches(embeddings: pa.ListArray, spaces: pa.Array) -> pa.RecordBatch:
        points = _normalize_vectors(embeddings, index.dimensions)
        is_match = (queries @ points.T >= config.threshold) & (
            query_spaces[:, None] == spaces
        )
        points = points[is_match.any(axis=0)]
        is_match = is_match[:, is_match.any(axis=0)]
        cells = index.nearest_cells(points, depth)
        num_matches = 0
        num_found = 0
        for query_idx in np.flatnonzero(is_match.any(axis=1)):
            probed_cells = query_cells[query_idx]
            match_cells = cells[
                is_match[query_idx] & (points != queries[query_idx]).any(axis=1)
            ]
            query_probes_match = np.isin(match_cells[:, 0], probed_cells)
            match_probes_query = (match_cells == probed_cells[0]).any(axis=1)
            num_found += np.count_nonzero(
                np.where(
                    match_cells[:, 0] >= probed_cells[0],
                    query_probes_match,
                    match_probes_query,
                )
            )
            num_matches += len(match_cells)
        return pa.record_batch({"links": [num_matches], "met": [num_found]})

    counts = map_arrow_slices(vectors, count_matches, "links bigint, met bigint")
    return counts.selectExpr("try_divide(sum(met), sum(links))").first()[0]


def _verify_candidates(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each matched ``node`` per tile, with its match count and local root (``centre``).

    A vector probes only cells numbered above its own, so each pair is compared at most once. To
    limit skew, the assigned and probing vectors of an oversized cell are hash-partitioned, and each
    pair of partitions forms a tile.
    """
    broadcast_config = vectors.sparkSession.sparkContext.broadcast(config)
    threshold = config.threshold

    def find_nearest_cells(embeddings: pa.ListArray) -> pa.ListArray:
        index = broadcast_config.value.index
        depth = broadcast_config.value.depth
        points = _normalize_vectors(embeddings, index.dimensions)
        blocks = np.array_split(points, ceil(len(points) / TILE_SIDE))
        cells = np.vstack([index.nearest_cells(block, depth) for block in blocks])
        return to_lists(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    indexed_df = vectors.withColumn(
        "cells", apply_arrow_kernel(find_nearest_cells, "array<bigint>", "embedding")
    )
    indexed_df = materialize(indexed_df.drop("key"))
    entries = indexed_df.selectExpr(
        "*", "explode(filter(cells, cell -> cell >= cells[0])) AS cell"
    )
    entries = entries.selectExpr(
        "* EXCEPT (cells)",
        "size(embedding) AS dimensions",
        "cell = cells[0] AS resides",
    )
    cell_keys = ["label", "dimensions", "cell"]
    partition_counts = entries.groupBy(cell_keys).agg(
        expr(f"greatest(ceil(count_if(resides) / {TILE_SIDE}), 1) AS homes"),
        expr(f"greatest(ceil(count_if(NOT resides) / {TILE_SIDE}), 1) AS guests"),
    )
    skewed_cells = materialize(partition_counts.filter("homes > 1 OR guests > 1"))
    entries = lookup(entries, skewed_cells, cell_keys, spread_by=["node"]).fillna(
        1, ["homes", "guests"]
    )
    entries = entries.selectExpr(
        "*",
        "pmod(xxhash64(node), IF(resides, homes, greatest(homes, guests))) AS part",
        "explode(sequence(0L, IF(resides, greatest(homes, guests), homes) - 1)) AS other",
    )
    tiled_df = entries.selectExpr(
        *cell_keys,
        "least(part, other) AS tile_row",
        "greatest(part, other) AS tile_column",
        "part",
        "resides",
        "node",
        "copies",
        "embedding",
    )
    return tiled_df.groupBy(*cell_keys, "tile_row", "tile_column").applyInArrow(
        lambda tile: _verify_tile(tile, threshold),
        "node bigint, links bigint, centre bigint",
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare assigned vectors with all others, only across partitions if the tile has two."""
    points = _normalize_vectors(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    nodes, copies, partition_ids, is_assigned = (
        tile[name].to_numpy() for name in ("node", "copies", "part", "resides")
    )
    assigned_idx = np.flatnonzero(is_assigned)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for block in np.array_split(assigned_idx, len(assigned_idx) // 256 + 1):
        src, dst = np.nonzero(points[block] @ points.T >= threshold)
        src = block[src]
        keep_mask = ~is_assigned[dst] | (src < dst)
        if tile["tile_row"][0] != tile["tile_column"][0]:
            keep_mask &= partition_ids[src] != partition_ids[dst]
        edges = np.stack([src, dst])[:, keep_mask]
        np.add.at(degrees, edges.ravel(), copies[edges[::-1].ravel()])
        roots = union_find(roots, edges)
    return pa.table({"node": nodes, "links": degrees, "centre": nodes[roots]}).filter(
        degrees > 0
    )
