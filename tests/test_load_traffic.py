"""Test that loads avoid unnecessary shuffles and shuffle only the rows and columns they need."""

from __future__ import annotations

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, when

from tests.tables import create_df, get_query_plan, collect_sorted_rows
from tillhouse.operators import enrich, joins, keys, sizing, star
from tillhouse.schemas import (
    DIM_CUSTOMER,
    REJECTS,
    TRANSACTION_FIELDS,
    Layout,
    text_columns,
)
from tillhouse.sources import table
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import boards
from tillhouse.warehouse import load
from tillhouse.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@pytest.fixture(scope="module")
def products(session):
    """Return a lookup table that exceeds the broadcast threshold only due to its long names."""
    df = session.range(1_000, numPartitions=1).selectExpr(
        "id AS product_id",
        "sha2(string(id), 512) AS product_name",
        "CAST(2 AS decimal(10,2)) AS product_price",
        *("1L AS supplier_id", "'Acme' AS supplier_name"),
        *("1L AS store_id", "'North' AS store_name"),
    )
    return materialize(df)


@pytest.fixture(scope="module")
def lines(session):
    """Return one order line per product, plus one with an unknown product ID."""
    df = session.range(1_001, numPartitions=1).selectExpr(
        "id AS arrival_no",
        "TIMESTAMP_NTZ '2020-01-01 12:00' AS received_at",
        "string(id) AS order_id",
        "'1/1/2020 10:00' AS order_date",
        "concat(' ', id) AS product_id",
        "'3' AS quantity",
        "'7' AS customer_id",
    )
    return materialize(df)


def test_long_product_names_do_not_trigger_shuffle(lines, products, monkeypatch):
    monkeypatch.setattr(load, "materialize", lambda df, **_: df)
    validated_df = load.validate_and_materialize(lines, products)
    assert not sizing.is_small(products)
    assert "hashpartitioning" not in get_query_plan(validated_df)
    assert tuple(
        validated_df.selectExpr("sum(sale)", "count(reject_reason)").first()
    ) == (6_000, 1)


def test_insert_if_absent_avoids_shuffle_when_few_keys_overlap(session):
    existing_df = materialize(session.range(100_000, numPartitions=1))
    inserts_df = keys.insert_if_absent(
        session.range(99_998, 100_002), existing_df, ["id"]
    )
    assert not sizing.is_small(existing_df)
    assert "hashpartitioning" not in get_query_plan(inserts_df)
    assert collect_sorted_rows(inserts_df) == [(100_000,), (100_001,)]


def test_shuffle_excludes_raw_copy_of_fields(lines, products):
    validated_df = enrich.validate(lines, products, "merge")
    exchanges = re.findall(
        r"\) Exchange\nInput .*arrival_no.*", get_query_plan(validated_df, "formatted")
    )
    assert exchanges and not any("raw#" in columns for columns in exchanges)
    expected_reject = (
        1_000,
        "1000",
        "1/1/2020 10:00",
        " 1000",
        "3",
        "7",
        "unknown_product",
    )
    assert collect_sorted_rows(enrich.rejected_lines(validated_df)) == [expected_reject]


@pytest.mark.parametrize("late", [[], [5, 900]])
def test_prefilter_selects_only_late_ids_despite_many_new_ids(
    session, monkeypatch, late
):
    monkeypatch.setattr(joins, "MAX_PROBE_IDS", 10)
    history_df = materialize(session.range(100_000, numPartitions=1))
    ids = [(n,) for n in (*late, *range(10**9, 10**9 + 50))]
    batch_df = session.createDataFrame(ids, "id bigint")
    assert collect_sorted_rows(joins.prefilter_by_ids(history_df, batch_df, "id")) == [
        (n,) for n in late
    ]


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(
    lines, products, monkeypatch
):
    amended_df = lines.filter("arrival_no < 5").withColumns(
        {"arrival_no": expr("arrival_no + 2000"), "quantity": lit("9")}
    )
    input_df = amended_df.union(lines).union(lines.filter("arrival_no = 7"))
    accepted_df = enrich.accepted_lines(
        load.validate_and_materialize(input_df, products)
    )
    expected = collect_sorted_rows(star.fact_sales(accepted_df))
    shuffled_counts = []
    original_first_per_key = keys.first_per_key

    def spy_first_per_key(df, *args):
        shuffled_counts.append(df.count())
        return original_first_per_key(df, *args)

    monkeypatch.setattr(sizing, "_SLIGHT_BYTES", 0)
    for module in (keys, star):
        monkeypatch.setattr(module, "first_per_key", spy_first_per_key)
    facts_df = star.fact_sales(accepted_df)
    assert shuffled_counts == [12] and collect_sorted_rows(facts_df) == expected
    assert tuple(facts_df.selectExpr("count(*)", "sum(quantity)").first()) == (
        1_000,
        3_000,
    )


@pytest.mark.parametrize("few_repeat", [True, False])
def test_deduplicates_null_keys(session, monkeypatch, few_repeat):
    monkeypatch.setattr(sizing, "_SLIGHT_BYTES", 0)
    monkeypatch.setattr(keys, "is_small", lambda _: few_repeat)
    df = create_df(
        session,
        [(4, None), (3, None), (2, 1), (1, 1), (5, 2)],
        place="int",
        id="bigint",
    )
    assert collect_sorted_rows(keys.drop_repeats(df, ["id"], "place")) == [
        (None, 3),
        (1, 1),
        (2, 5),
    ]


def test_large_history_is_copied_in_small_splits_without_shuffle(
    session, tmp_path, monkeypatch
):
    pq.write_table(
        pa.table({"id": range(40_000)}), tmp_path / "old.parquet", row_group_size=500
    )
    history_df = session.read.parquet(str(tmp_path / "old.parquet"))
    num_splits = 40 + session.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.source_bytes(history_df) // num_splits
    )
    monkeypatch.setattr(sizing, "_SLIGHT_BYTES", 0)
    monkeypatch.setattr(table, "MAX_ROWS_PER_WRITER", 8_000)
    spec = Layout("copy", {"id": "bigint"}, ("id",))
    target_table = table.StoredTable(
        Location(session, tmp_path), spec, table.id_block_partition("id")
    )
    plans, original_write = [], target_table._write

    def spy_write(df, *args, **kwargs):
        plans.append(get_query_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(target_table, "_write", spy_write)
    target_table.append(history_df, "old")
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "copy").rglob("*.parquet")
    ]
    assert "Exchange" not in plans[0] and max(rows_per_file) <= 8_000
    assert collect_sorted_rows(target_table.read()) == collect_sorted_rows(history_df)


def test_product_join_input_keeps_only_non_canonical_strings(
    lines, products, monkeypatch
):
    join_inputs, original_lookup = [], enrich.lookup

    def spy_lookup(df, *args, **kwargs):
        join_inputs.append(
            df.select(*(name for name, dtype in df.dtypes if "string" in dtype))
        )
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(enrich, "lookup", spy_lookup)
    enrich.validate(lines, products, "merge")
    retained_strings = {
        value
        for row in collect_sorted_rows(join_inputs[0])
        for value in row
        if value is not None
    }
    assert retained_strings == {f" {product_id}" for product_id in range(1_001)}


@pytest.mark.parametrize("strategy", joins.STRATEGIES)
def test_rejected_lines_preserve_raw_text(session, products, strategy):
    # The malformed fields are synthetic test data.
    input_rows = [
        (1, "5", "3/8/2020 2:05", "5000", "-2", "7"),
        (2, "+5", "03/08/2020 02:05:59 PM", "05000", "-0", "7\t"),
        (3, "5.0", "2/30/2020 25:00", "", "2147483648", "9223372036854775808"),
        (4, "5", "1/1/1 0:00", "5000", None, ""),
        (5, None, None, None, None, None),
    ]
    raw_df = create_df(
        session, input_rows, arrival_no="bigint", **text_columns(*TRANSACTION_FIELDS)
    )
    rejected_df = enrich.rejected_lines(
        enrich.validate(raw_df, enrich.select_validation_columns(products), strategy)
    )
    assert collect_sorted_rows(rejected_df.drop("reject_reason")) == input_rows


@pytest.mark.parametrize("tasks", [None, 5])
def test_spike_detection_shuffles_daily_totals_once(
    session, tmp_path, monkeypatch, tasks
):
    sales_df = session.range(6, numPartitions=1).selectExpr(
        "id % 2 AS product_id",
        "make_timestamp_ntz(2020, 1, int(id) + 1, 0, 0, 0) AS order_ts",
        "CAST(IF(id = 5, 30, 10) AS decimal(18,2)) AS sale",
    )
    daily_spikes = boards.DailySpikes(Location(session, tmp_path))
    plans = []
    original_revise = daily_spikes.alerts.revise

    def spy_revise(retracted_df, new_alerts_df, label):
        plans.append(get_query_plan(new_alerts_df, "formatted"))
        original_revise(retracted_df, new_alerts_df, label)

    monkeypatch.setattr(boards, "task_count", lambda *_: tasks, raising=False)
    monkeypatch.setattr(daily_spikes.alerts, "revise", spy_revise)
    daily_spikes.update(
        boards.MicroBatch("first", None, materialize(sales_df), None, None)
    )
    assert len(re.findall(r"\) Exchange\nInput .*full_date", plans[0])) == 1
    assert collect_sorted_rows(daily_spikes.read()) == [
        (1, date(2020, 1, 6), 30, 2, 10.0)
    ]


@pytest.mark.parametrize("main_year", [2020, None])
def test_skewed_write_does_not_shuffle_dominant_partition(
    session, tmp_path, monkeypatch, main_year
):
    year_col = when(expr("id % 1000 < 40"), expr("int(id % 1000)")).otherwise(main_year)
    df = session.range(4_000, numPartitions=4).withColumn("year", year_col)
    spec = Layout("yearly", {"id": "bigint", "year": "int"}, ("id",))
    yearly_table = table.StoredTable(
        Location(session, tmp_path), spec, {"sale_year": "year"}
    )
    monkeypatch.setattr(sizing, "_SLIGHT_BYTES", 0)
    yearly_table.append(df, "all")
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(rows_per_file) == [4] * 40 + [960] * 4
    assert collect_sorted_rows(
        yearly_table.read().select(spec.columns)
    ) == collect_sorted_rows(df)


def test_insert_if_absent_shuffles_only_late_rows_when_many_keys_overlap(
    session, monkeypatch
):
    existing_df = materialize(session.range(0, 100_000, 2, numPartitions=1))
    late_df = session.range(60_000, 99_999)
    new_df = session.range(200_000, 300_000)
    batch_df = materialize(
        late_df.union(new_df).union(create_df(session, [(None,)], id="bigint"))
    )
    shuffled_counts = []
    original_join = type(batch_df).join

    def spy_join(df, other, on=None, how=None):
        joined_df = original_join(df, other, on, how)
        if "SortMergeJoin" in get_query_plan(joined_df):
            shuffled_counts.append(df.count())
        return joined_df

    monkeypatch.setattr(type(batch_df), "join", spy_join)
    inserts_df = keys.insert_if_absent(batch_df, existing_df, ["id"])
    expected = (None, *range(60_001, 99_999, 2), *range(200_000, 300_000))
    assert shuffled_counts == [late_df.count()] and collect_sorted_rows(inserts_df) == [
        (n,) for n in expected
    ]


def add_amended_lines(lines_df):
    """Return the order lines plus five later-arriving duplicates with a different quantity."""
    overrides = {"arrival_no": expr("arrival_no + 2000"), "quantity": lit("9")}
    return lines_df.filter("arrival_no < 5").withColumns(overrides).union(lines_df)


def test_large_load_does_not_materialize_all_fact_rows(
    lines, products, tmp_path, monkeypatch
):
    materialized_counts = []

    def spy_materialize(df, **kwargs):
        materialized_df = materialize(df, **kwargs)
        if {"total_sale", "reject_reason"} & set(df.columns):
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(sizing, "_SLIGHT_BYTES", 0)
    monkeypatch.setattr(keys, "materialize", spy_materialize)
    warehouse = Warehouse(lines.sparkSession, str(tmp_path))
    customers_df = create_df(
        lines.sparkSession, [(7, None, None)], **DIM_CUSTOMER.types
    )
    load.StarLoader(warehouse, enrich.MasterData(products, customers_df)).load(
        add_amended_lines(lines)
    )
    totals_df = warehouse.star().sales.selectExpr("count(*)", "sum(quantity)")
    assert (
        tuple(totals_df.first()) == (1_000, 3_000)
        and warehouse[REJECTS].read().count() == 1
    )
    assert materialized_counts == [5]
