"""Connected components and PageRank on undirected graphs whose nodes are 64-bit ids."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import MAX_SALTS, lookup
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.sources.scratch import materialize, add_package_to_worker_path

# Maximum number of edges that a task buffers in memory.
EDGES_AT_ONCE = 1_000_000
# A high-degree node's links are spread across tasks in salt buckets (slots) of about this size.
LINKS_PER_SLOT = 20_000
_STEPS_PER_CHECK = 6
# Memory growth factor of an iteration: a task both sorts its links and sums their contributions.
_STEP_GROWTH = 2
# The random walk's convergence rate that Chebyshev acceleration is tuned for. Any value up to 1
# converges on any graph; this one is fastest on co-purchase networks.
_EXPECTED_CONVERGENCE_RATE = 0.7


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` (the lowest node id in it) and ``component_size``."""
    node_roots = with_component_roots(nodes, edges)
    components = node_roots.groupBy("leader").agg(
        expr("min(node) AS component"), expr("count(*) AS component_size")
    )
    return lookup(node_roots, components, "leader", "inner", spread_by=["node"]).drop(
        "leader"
    )


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the root (representative) of each ``node``'s component.

    ``edges`` has the columns ``a`` and ``b``. The graph is contracted until it fits in one task:
    each node merges into the node with the lowest hash among itself and its neighbours. Reseeding
    the hash in each round removes a constant fraction of the nodes, so even a long chain needs
    only a logarithmic number of rounds (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    root_mappings = [nodes.withColumn("leader", col("node"))]
    for seed in itertools.count():
        edges = materialize(_contract_within_partitions(edges, seed))
        if edges.count() <= EDGES_AT_ONCE:
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        round_roots = materialize(
            neighbours.groupBy("node").agg(
                expr(f"min_by(other, xxhash64(other, {seed})) AS leader")
            )
        )
        root_mappings.append(round_roots)
        with_root_a = lookup(
            edges, round_roots.toDF("a", "leader_a"), "a", spread_by=["b"]
        )
        with_both_roots = lookup(
            with_root_a,
            round_roots.toDF("b", "leader_b"),
            "b",
            traffic=edges,
            spread_by=["a"],
        )
        edges = (
            with_both_roots.filter("leader_a <> leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )

    # Propagate the final roots back through the contraction rounds, from last to first.
    node_roots = materialize(
        _contract_within_partitions(edges.coalesce(1), seed).toDF("node", "leader")
    )
    while root_mappings:
        final_roots = node_roots.selectExpr("node AS leader", "leader AS final_leader")
        joined = lookup(root_mappings.pop(), final_roots, "leader", spread_by=["node"])
        node_roots = materialize(
            joined.selectExpr(
                "* EXCEPT (leader, final_leader)",
                "coalesce(final_leader, leader) AS leader",
            )
        )
    return node_roots


def union_find(centre: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find and return the lowest node in each node's component.

    Nodes are numbered from 0. ``centre`` holds each node's current root, and ``edges`` holds the
    edges to add, with shape ``(2, n)``.
    """
    while (edges := centre[edges[:, centre[edges[0]] != centre[edges[1]]]]).size:
        np.minimum.at(centre, edges.max(axis=0), edges.min(axis=0))
        while (centre != centre[centre]).any():
            centre = centre[centre]
    return centre


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Reduce each bounded chunk of edges to star graphs over the same nodes, like a combiner."""
    max_buffered_edges = EDGES_AT_ONCE

    def to_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_indices])
        ids = ids[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = ids[union_find(np.arange(len(ids)), endpoints)]
        return pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield to_star_edges(buffer)
                buffer = []
        if buffer:
            yield to_star_edges(buffer)

    add_package_to_worker_path(edges.sparkSession)
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS ha", f"xxhash64(b, {seed}) AS hb"
    )
    return hashed.mapInArrow(contract_partition, "a bigint, b bigint")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s ``neighbours``, ``strength`` and weighted PageRank ``score``.

    ``links`` has ``node``, ``target`` and a positive integer ``weight``, and lists every link in
    both directions. This symmetry makes strength (weighted degree) a good initial estimate and
    allows Chebyshev acceleration. Iteration stops once every score is provably within the
    relative ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError("damping must lie in [0, 1), and tolerance be at least 1e-9")
    links = materialize(links)
    # Links in a dense subgraph compress extremely well, so size tasks by row count as well.
    with bounded_tasks(links, _STEP_GROWTH, links.count()):
        return _run_page_rank(links, damping, tolerance)


def _run_page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    nodes = materialize(
        links.groupBy("node").agg(
            expr("count(*) AS neighbours"), expr("sum(weight) AS strength")
        )
    )
    node_count, total_strength = nodes.selectExpr("count(*)", "sum(strength)").first()
    if not node_count:
        return nodes.selectExpr("*", "0D AS score")

    slot_sql = f"pmod(xxhash64(target), {_link_slot_count_sql()}) AS slot"
    out_links = lookup(links, nodes, "node", "inner").selectExpr(
        "node", slot_sql, "target", "weight / strength AS share"
    )
    # Self-loops carry each node's own state through the single aggregation in each iteration.
    transitions = materialize(
        out_links.union(nodes.selectExpr("node", "0", "node", "NULL"))
    )

    base_score = (1 - damping) / node_count
    initial_score_sql = f"{base_score!r}D + {damping / total_strength!r}D * strength"
    state = nodes.selectExpr("*", f"{initial_score_sql} AS guess", "0D AS last_guess")
    momenta = _chebyshev_momenta(damping * _EXPECTED_CONVERGENCE_RATE)
    while True:
        for momentum in itertools.islice(momenta, _STEPS_PER_CHECK):
            state = _page_rank_step(state, transitions, base_score, damping, momentum)
        state = materialize(state)
        if _error_bound(state, base_score, damping) <= tolerance / (1 + tolerance):
            return materialize(nodes.join(state.select("node", "score"), "node"))


def _link_slot_count_sql() -> str:
    """Return SQL for a node's slot count, using strength as an upper bound on its degree."""
    return f"least(ceil(strength / {LINKS_PER_SLOT}), {MAX_SALTS})"


def _chebyshev_momenta(radius: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - radius**2 * momentum / 4)
        yield momentum


def _page_rank_step(
    state: DataFrame,
    transitions: DataFrame,
    base_score: float,
    damping: float,
    momentum: float,
) -> DataFrame:
    state_columns = ("strength", "guess", "last_guess")
    salted_state = state.selectExpr(
        "node",
        *state_columns,
        f"explode(sequence(0L, {_link_slot_count_sql()} - 1)) AS slot",
    )
    agg_exprs = (
        f"{base_score!r}D + {damping!r}D * sum(guess * share) AS score",
        *(f"max(IF(share IS NULL, {name}, NULL)) AS {name}" for name in state_columns),
    )
    aggregated = (
        salted_state.join(transitions, ["node", "slot"])
        .groupBy("target")
        .agg(*map(expr, agg_exprs))
    )
    return aggregated.selectExpr(
        "target AS node",
        "strength",
        "score",
        f"last_guess + {momentum!r}D * (score - last_guess) AS guess",
        "guess AS last_guess",
    )


def _error_bound(state: DataFrame, base_score: float, damping: float) -> float:
    """Return an upper bound on every score's relative error, from the last iteration's residuals.

    Errors propagate the same way as scores. Residuals of at most r times the base score therefore
    imply errors of at most r times the solution, and residuals of at most r times the strengths
    imply errors of at most r / (1 - damping) times the strengths. The last iteration scales both
    bounds by a further factor of ``damping``.
    """
    residual_sql = "abs(score - last_guess)"
    base_bound, strength_bound = state.selectExpr(
        f"max({residual_sql}) / {base_score!r}D",
        f"max({residual_sql} / strength) * max(strength / greatest(score, {base_score!r}D))",
    ).first()
    return damping * min(base_bound, strength_bound / (1 - damping))
