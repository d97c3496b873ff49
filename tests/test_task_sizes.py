"""Tests that data growth increases task count rather than task size, without changing results."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import date

import pytest

from tests.tables import create_df, get_query_plan, collect_sorted_rows
from tillhouse.analytics import baskets
from tillhouse.analytics.recommendations import customer_recommendations
from tillhouse.operators import graph, sizing
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_DATE, FACT_SALES
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def star(spark):
    sales_df = spark.range(6_000, numPartitions=1).selectExpr(
        "id DIV 3 AS transaction_id",
        "id DIV 12 AS customer_id",
        "pmod(xxhash64(id), 40) AS product_id",
        "id % 2 AS store_id",
        "20200101L AS date_id",
        "CAST(id % 7 AS decimal(18,2)) AS total_sale",
    )
    date_row = (20200101, date(2020, 1, 1), 1, 1, 1, 2020, "Winter", "Weekday")
    tables = {
        FACT_SALES: materialize(sales_df),
        DIM_DATE: create_df(spark, [date_row], **DIM_DATE.types),
    }
    return Star(tables.__getitem__)


@pytest.fixture
def shrink_tasks(spark, star, monkeypatch):
    """Return a callable that lowers the task size limit so the facts need more tasks than cores."""
    bytes_per_task = sizing.source_bytes(star.sales) // (
        spark.sparkContext.defaultParallelism + 4
    )
    return lambda: monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", bytes_per_task)


def assert_same_result_with_more_tasks(job, shrink_tasks, *partition_keys: str) -> None:
    expected = collect_sorted_rows(job())
    shrink_tasks()
    result_df = job()
    key_pattern = "".join(rf"{name}#\w+, " for name in partition_keys)
    assert re.search(
        rf"hashpartitioning\({key_pattern}\d+\), REPARTITION_BY_NUM",
        get_query_plan(result_df),
    )
    assert expected and collect_sorted_rows(result_df) == expected


def test_recommendations_scale_task_count(star, shrink_tasks, nothing_is_small):
    def job():
        return customer_recommendations(star)

    assert_same_result_with_more_tasks(job, shrink_tasks, "customer_id", "product_id")


def test_basket_size_profile_scales_task_count(star, shrink_tasks):
    def job():
        return baskets.basket_size_profile(star.sales)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(baskets, "materialize", lambda df: df)
        assert_same_result_with_more_tasks(
            job, shrink_tasks, "transaction_id", "product_id"
        )


def track_materialized_skew(monkeypatch, module, column: str) -> list[float]:
    """Record the largest file's row share for each table with ``column`` the module materializes."""
    max_shares = []

    def materialize_and_track(df):
        materialized_df = materialize(df)
        if column in df.columns:
            rows_per_file = [
                count
                for _, count in materialized_df.groupBy("_metadata.file_name")
                .count()
                .collect()
            ]
            max_shares.append(
                max(rows_per_file, default=0) / max(sum(rows_per_file), 1)
            )
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_track)
    return max_shares


@pytest.fixture
def one_shuffle_task(spark):
    """Use one shuffle partition, far too few for the data, and disable AQE coalescing."""
    overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_bounded_tasks_restores_conf_after_last_overlapping_context_exits(
    spark, star, shrink_tasks
):
    def get_partition_conf():
        return [
            spark.conf.get(name)
            for name in (sizing._SHUFFLE_PARTITIONS_KEY, *sizing._PARTITION_SIZE_KEYS)
        ]

    original_conf = get_partition_conf()
    shrink_tasks()
    with ExitStack() as outer_stack, pytest.raises(ZeroDivisionError):
        outer_stack.enter_context(sizing.bounded_tasks(star.sales, 5))
        with sizing.bounded_tasks(star.sales, 2):
            outer_stack.close()
            assert get_partition_conf()[0] == str(sizing.task_count(star.sales, 2))
            raise ZeroDivisionError
    assert get_partition_conf() == original_conf


def get_max_partition_share(df) -> float:
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    return max(counts) / sum(counts)


def test_page_rank_distributes_highly_compressible_edges_across_tasks(
    spark, one_shuffle_task, nothing_is_small, monkeypatch
):
    edges_df = spark.range(3_600, numPartitions=1).selectExpr(
        "id DIV 60 AS node", "id % 60 AS target", "2L AS weight"
    )
    rows_per_task = 3_600 // (spark.sparkContext.defaultParallelism + 2)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task, raising=False)
    max_shares = track_materialized_skew(monkeypatch, graph, "score")
    ranked_df = graph.page_rank(edges_df.filter("node <> target"))
    assert collect_sorted_rows(ranked_df) == [
        (n, 59, 118, pytest.approx(1 / 60)) for n in range(60)
    ]
    assert max(max_shares) < 1 / 2 and get_max_partition_share(ranked_df) < 1
