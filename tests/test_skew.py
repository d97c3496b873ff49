"""Tests that joins and rankings stay correct under skew and split hot keys across tasks."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.tables import create_df, collect_rows, collect_sorted_rows
from tillhouse.operators import joins, sizing
from tillhouse.operators.ranking import with_running_sums
from tillhouse.plans import reports
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with AQE (so no partition coalescing) and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_identical_hot_key_rows(cluster, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    ids_df = cluster.range(30_000, numPartitions=32)
    skewed_df = ids_df.selectExpr(f"IF(id % 2 = 0, {hot_key}, id) AS k")
    lookup_df = materialize(cluster.range(20_000).selectExpr("id AS k", "-id AS v"))
    joined_rows = collect_rows(
        joins.lookup(skewed_df, lookup_df, "k").selectExpr("*", "spark_partition_id()")
    )
    assert len(joined_rows) == 30_000
    assert all(
        v == (-k if k is not None and k < 20_000 else None) for k, v, _ in joined_rows
    )
    partition_ids = [partition_id for _, _, partition_id in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.25 * len(joined_rows)


def test_broadcast_requires_known_size_below_threshold(spark):
    session = spark.newSession()
    materialized_df = materialize(session.range(10_000))
    unknown_size_df = session.createDataFrame([(1,)], "id bigint")
    assert sizing.is_small(materialized_df.distinct()) and not sizing.is_small(
        materialized_df.union(unknown_size_df)
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert sizing.broadcast_limit(session) == 1024
    assert not sizing.is_small(materialized_df.filter("id = 1"))


def test_table_small_only_when_compressed_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    names_df = materialize(
        session.range(2_000).selectExpr("id", "repeat('name', 5000) AS name")
    )
    assert sizing.source_bytes(names_df) < sizing.broadcast_limit(session)
    assert sizing.is_small(names_df.select("id")) and not sizing.is_small(names_df)
    assert not sizing.is_small(names_df.selectExpr("struct(array(name)) AS nested"))
    joins.lookup(session.range(5), names_df, "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_lookup_distributes_hot_key_from_single_partition(cluster, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = cluster.range(10_000, numPartitions=1).selectExpr("id", "7L AS k")
    joined_df = joins.lookup(
        skewed_df, materialize(cluster.range(9).toDF("k")), "k", spread_by=["id"]
    )
    partition_ids = collect_rows(joined_df.selectExpr("spark_partition_id()"))
    assert (
        len(partition_ids) == 10_000
        and max(map(partition_ids.count, set(partition_ids))) < 2_500
    )


def test_slice_pushes_date_filter_down_to_every_fact_scan(cluster, test_data, capsys):
    reports.sales_slice_dice(cluster, str(test_data / "sf0.001")).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "dw_sales.parquet" in node
    ]
    assert len(scans) > 1 and all("In(date_id, [2024" in scan for scan in scans)


@pytest.mark.parametrize(
    ("most_ids", "most_ranges", "rows"), [(6, 1, 6), (3, 1, 942), (3, 2, 46), (3, 3, 8)]
)
def test_prefilter_by_ids_keeps_all_matches(
    cluster, monkeypatch, most_ids, most_ranges, rows
):
    monkeypatch.setattr(joins, "MAX_PROBE_IDS", most_ids)
    monkeypatch.setattr(joins, "MAX_ID_RANGES", most_ranges)
    probe_ids = [(-900,), (-3,), (0,), (1,), (40,), (41,)]
    history_df = materialize(cluster.range(-1000, 1000))
    filtered_rows = collect_rows(
        joins.prefilter_by_ids(
            history_df, create_df(cluster, [*probe_ids, (None,)], id="bigint"), "id"
        )
    )
    assert set(probe_ids) <= set(filtered_rows)
    assert len(filtered_rows) == rows


@pytest.mark.parametrize("per", [[], ["team"]])
def test_running_sums_accumulate_across_range_partitions(cluster, per):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(-3, 3), n) for n in range(400)]
    df = create_df(cluster, rows, team="int", points="int", n="int")
    result_df = with_running_sums(
        df, ["-points", "n"], {"place": "1", "score": "points"}, per
    )

    expected = []
    for team in (1, 2, 3) if per else (None,):
        group = sorted(
            (r for r in rows if team in (r[0], None)), key=lambda r: (-r[1], r[2])
        )
        scores = list(itertools.accumulate(row[1] for row in group))
        expected += [
            (row[2], i + 1, scores[i], scores[-1]) for i, row in enumerate(group)
        ]
    assert collect_sorted_rows(
        result_df.select("n", "place", "score", "score_total")
    ) == sorted(expected)
