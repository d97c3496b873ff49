from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_expected_rows,
    generate_text,
    table,
)
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import bk_tree, jobs, simhash
from tillhouse.llm.bk_tree import BKForest, hamming

NEAR_DUPLICATE_DOCS = [
    (100 + n, generate_text("base", 600) + generate_text(n, n)) for n in range(30)
]


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Return distinct fingerprints: random values plus chains and clusters of near-duplicates."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(450):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints[:3] + fingerprints[-5:])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.fixture(scope="module")
def grouped() -> list[tuple]:
    """Return (row, fingerprint, component members) for each edge-case and near-duplicate document."""
    rows = EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS
    fingerprints = [plain.reference_simhash(text) for _, text in rows]
    component_ids = plain.reference_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    members = [
        [row for row, other_id in zip(rows, component_ids) if other_id == component_id]
        for component_id in component_ids
    ]
    return list(zip(rows, fingerprints, members))


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_forest_search_matches_brute_force_within_each_bucket(prints, radius):
    buckets = np.arange(len(prints)) % 3
    forest = BKForest.grow(buckets[buckets != 1], prints[buckets != 1])
    levels = forest.search(buckets, prints, radius)
    matches = [pair for probes, nodes in levels for pair in zip(probes, nodes)]
    within_radius = hamming(prints[:, None], forest.fingerprints) <= radius
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (buckets[:, None] == forest.buckets)))
    )


def test_search_prunes_edges_outside_the_radius(monkeypatch):
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 5_000)
    forest = BKForest.grow(np.zeros(len(fingerprints), int), fingerprints)
    comparison_counts = []
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    list(forest.search(np.zeros(100, int), fingerprints[:100], radius=2))
    assert sum(comparison_counts) < 0.2 * 100 * len(fingerprints)


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**13])
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.bucket_masks(count, radius=4)
    rng = random.Random(count)
    assert len(masks) <= 70
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & diff_bits == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_components_match_all_pairs_comparison_when_shards_are_split(
    spark, prints, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(simhash, "PART_SIZE", 16)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    nodes_df = table(session, zip(prints.tolist()), node=pa.int64()).select("node")
    edges_df = simhash.links(nodes_df, radius=4)
    edges = {
        frozenset(np.searchsorted(prints, edge).tolist())
        for edge in collect_rows(edges_df)
    }
    within_radius = hamming(prints[:, None], prints) <= 4
    expected = plain.reference_components(len(prints), lambda a, b: within_radius[a, b])
    assert (
        plain.reference_components(len(prints), lambda a, b: {a, b} in edges)
        == expected
    )
    edges_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (broadcast_limit != "-1")


def test_job_returns_fingerprint_and_component_for_each_row(spark, grouped, tmp_path):
    create_documents_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert len({tuple(members) for *_, members in grouped}) < len(
        {fingerprint for _, fingerprint, _ in grouped}
    )
    assert collect_sorted_rows(
        jobs.simhash_components(spark, str(tmp_path))
    ) == sort_expected_rows(
        (
            row[0],
            f"{fingerprint:016x}",
            min((doc_id for doc_id, _ in members if doc_id is not None), default=None),
        )
        for row, fingerprint, members in grouped
    )


def test_keeps_exactly_one_row_per_component(spark, grouped):
    docs = create_documents_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    deduped_df = simhash.drop_near_duplicates(docs)
    expected = {
        min(members, key=lambda row: (row[0] is None, row[0]))
        for *_, members in grouped
    }
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == sort_expected_rows(expected)


def test_empty_input_returns_no_components(spark):
    assert collect_rows(simhash.find_near_copies(create_documents_df(spark, []))) == []
