from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.tables import create_df, collect_rows, collect_sorted_rows
from tillhouse.operators import graph
from tillhouse.plans import products, products_sql


@pytest.mark.parametrize("edges_at_once", [20, 1000])
def test_connected_components_merge_across_tasks_and_iterations(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", edges_at_once)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    chain_ids = range(100, 500)
    star_ids = range(1000, 1200)
    extreme_ids = [-(2**63), 2**63 - 1]
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        *((1199, leaf) for leaf in star_ids),
        extreme_ids,
        extreme_ids[::-1],
    ]
    random.Random(2).shuffle(edges)
    components = [chain_ids, star_ids, extreme_ids, [7]]
    nodes_df = create_df(
        session,
        [(node,) for component in components for node in component],
        node="bigint",
    )
    result_df = graph.connected_components(
        nodes_df, create_df(session, edges, a="bigint", b="bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def assert_valid_page_rank(actual: list[tuple], edges: list[tuple]) -> None:
    node_index = {node: i for i, node in enumerate(sorted({edge[0] for edge in edges}))}
    weights = np.zeros((len(node_index), len(node_index)))
    for node, target, weight in edges:
        weights[node_index[node], node_index[target]] = weight
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weighted_degrees
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )
    assert [row[:3] for row in actual] == list(
        zip(node_index, (weights > 0).sum(axis=0), weighted_degrees)
    )
    np.testing.assert_allclose([row[3] for row in actual], expected_ranks, rtol=1e-3)


def test_page_rank_is_within_tolerance_on_hubs_and_chains(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SLOT", 50)
    star_edges = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 300)]
    chain_edges = [(n, n + 1, 2 ** (n - 400)) for n in range(400, 430)]
    directed_edges = [*star_edges, *chain_edges, (-1, -2, 5)]
    edges = directed_edges + [(b, a, weight) for a, b, weight in directed_edges]
    edges_df = create_df(spark, edges, node="bigint", target="bigint", weight="bigint")
    assert_valid_page_rank(collect_sorted_rows(graph.page_rank(edges_df)), edges)
    assert collect_rows(graph.page_rank(edges_df.limit(0))) == []


def test_product_centrality_uses_pairs_in_at_least_two_baskets(spark, odd_data):
    edges = run_sql(
        odd_data,
        f"""{products_sql.BASKET_CTES}
        SELECT product_id, partner_id, pair_baskets FROM pairs WHERE pair_baskets >= 2""",
    )
    actual = collect_sorted_rows(products.product_centrality(spark, odd_data))
    assert_valid_page_rank(actual, [tuple(row.values()) for row in edges.to_pylist()])
