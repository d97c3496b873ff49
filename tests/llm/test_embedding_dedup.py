from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import sort_expected_rows, table
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import embedding_dedup
from tillhouse.llm.multi_index import MultiIndex


def create_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


@pytest.fixture(scope="module")
def cloud() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vectors, their labels and the ground-truth adjacency matrix.

    The vectors form small clusters and one large cluster, with many pairs near the threshold.
    """
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(500, 32))[
        np.r_[rng.integers(0, 500, 1_000), [0] * 400]
    ]
    vectors = (centroids + 0.13 * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors[-20:] = vectors[0]
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    return vectors, labels, adjacency


def test_cells_are_probed_in_order_of_distance():
    points = np.random.default_rng(2).normal(size=(200, 7))
    index = MultiIndex.fit(points, centres=5)
    cell_centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    expected_order = np.linalg.norm(points[:, None] - cell_centroids, axis=2).argsort(
        axis=1
    )
    assert (index.nearest_cells(points, depth=99) == expected_order).all()


def test_search_reaches_target_recall_without_false_positives(
    spark, cloud, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 4)
    vectors, labels, adjacency = cloud
    df = create_embeddings_df(spark, zip(range(len(vectors)), vectors, labels))
    actual = np.array(collect_sorted_rows(embedding_dedup.find_near_duplicates(df)))
    degrees = adjacency.sum(axis=1)
    components = plain.reference_components(len(adjacency), adjacency.item)
    assert (actual[:, 1] <= degrees).all()
    assert [components[int(n)] for n in actual[:, 2]] == components
    for mask in (degrees >= 0, degrees < 10):
        assert actual[mask, 1].sum() >= 0.97 * degrees[mask].sum()
    assert actual[0, 4] == pytest.approx(actual[:, 1].sum() / degrees.sum(), abs=0.02)


def test_fine_grained_index_reaches_target_recall_on_held_out_rows(spark, monkeypatch):
    # 64 centroids are fitted on 512 of 12,000 vectors, which form pairs just above the threshold.
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 1)
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(6_000, 64, 2))).Q
    vectors = np.vstack([planes @ [1, 0], planes @ [1, 0.2]]).astype(np.float32)
    df = create_embeddings_df(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors))
    )
    result_df = embedding_dedup.find_near_duplicates(df, sample_size=512)
    [(recall, reported_recall)] = collect_rows(
        result_df.selectExpr("avg(n_links)", "min(recall)")
    )
    assert (recall, reported_recall) == pytest.approx((1, recall), abs=0.015)


def test_single_vector_is_kept(spark):
    result_df = embedding_dedup.find_near_duplicates(
        create_embeddings_df(spark, [(1, [0, 0, 1], 0)])
    )
    assert collect_rows(result_df) == [(1, 0, 1, True, None)]


def test_tiling_skewed_cells_counts_each_edge_once(
    spark, cloud, monkeypatch, nothing_is_small
):
    vectors, labels, adjacency = cloud
    # Fitting the index on the large cluster splits it across cells, and every cell is probed.
    cluster = vectors[-300:-100] / np.linalg.norm(
        vectors[-300:-100], axis=1, keepdims=True
    )
    search_config = embedding_dedup.SearchConfig(
        MultiIndex.fit(cluster, centres=2), depth=4, threshold=0.98
    )
    monkeypatch.setattr(embedding_dedup, "plan_search", lambda *_: search_config)
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 70)
    df = create_embeddings_df(spark, zip(range(len(vectors)), vectors, labels))
    components = plain.reference_components(len(adjacency), adjacency.item)
    assert collect_sorted_rows(
        embedding_dedup.find_near_duplicates(df).drop("recall")
    ) == [
        (n, adjacency[n].sum(), component, n == component)
        for n, component in enumerate(components)
    ]


def test_invalid_vectors_never_match_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, np.nan, 0],
        [1, np.inf, 0],
        [1, -np.inf, 0],
    ]
    isolated_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    isolated_rows += [
        (40, [1, 0, 0], None),
        (41, [1, 0, 0], None),
        (42, [1, 0, 0], 2),
        (43, [1, 0], 1),
    ]
    isolated_rows += [(44, [-1, 0, 0], 1), (45, [1, 0, 0.3], 1)]
    chained_rows = [(5, [1, 0, 0], 1)] * 2 + [
        (None, [1e30, 1.5e29, 0], 1),
        (3, [1, 0.3, 0], 1),
    ]
    higher_dim_rows = [(7, [1, 0, 0, 5], 1), (8, [1, 0, 0, 5.1], 1)]
    result_df = embedding_dedup.find_near_duplicates(
        create_embeddings_df(spark, isolated_rows + chained_rows + higher_dim_rows)
    )
    assert collect_sorted_rows(result_df.drop("recall")) == sort_expected_rows(
        [(n, 0, n, True) for n, *_ in isolated_rows]
        + [(5, 2, 3, False), (5, 2, 3, False), (None, 3, 3, False), (3, 1, 3, True)]
        + [(7, 1, 7, True), (8, 1, 7, False)]
    )


def test_empty_input_returns_no_components(spark):
    assert (
        collect_rows(
            embedding_dedup.find_near_duplicates(create_embeddings_df(spark, []))
        )
        == []
    )
