"""Tests that warehouse repair enforces key constraints and accounts for every source fact."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.tables import collect_sorted_rows, write_table
from tillhouse import schemas
from tillhouse.operators import joins
from tillhouse.plans import loads
from tillhouse.schemas import DIM_DATE, DIM_STORE, FACT_SALES
from tillhouse.warehouse.repair import FACT_QUARANTINE, validate_repair, classify_facts
from tillhouse.warehouse.store import Warehouse, open_star

MONDAY = (date(2024, 1, 1), 1, 1, 1, 2024, "Winter", "W")
TUESDAY = (date(2024, 1, 2), 2, 1, 1, 2024, "Winter", "W")


def make_fact_row(
    order_id: int, customer: int | None = 1, date_id: int = 20240101, store: int = 1
) -> tuple:
    return (order_id, customer, 1, store, date_id, 1, 2, Decimal(3), Decimal(6))


def write_star(folder, facts: list[tuple]) -> str:
    write_table(folder, FACT_SALES, facts)
    write_table(folder, DIM_DATE, [(7, *MONDAY), (20240101, *MONDAY), (8, *TUESDAY)])
    write_table(folder, DIM_STORE, [(1, "North")])
    write_table(folder, schemas.DIM_SUPPLIER, [(1, None)])
    write_table(folder, schemas.DIM_CUSTOMER, [(1, None, None)])
    write_table(folder, schemas.DIM_PRODUCT, [(1, "Alpha", Decimal(3))])
    return str(folder)


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    """Run a repair and return the source path, the target path and each fact's outcome."""
    facts = [
        *(make_fact_row(1), make_fact_row(1, date_id=7)),
        *(make_fact_row(2), make_fact_row(2), make_fact_row(2, customer=None)),
        *(make_fact_row(3), make_fact_row(3, date_id=7, store=9)),
        *(
            make_fact_row(4, customer=None, date_id=8),
            make_fact_row(4, customer=None, date_id=8),
        ),
        make_fact_row(5, date_id=20240102),
    ]
    source_dir = write_star(tmp_path_factory.mktemp("old"), facts)
    target_dir = tmp_path_factory.mktemp("new")
    return (
        source_dir,
        str(target_dir),
        loads.warehouse_repair(spark, source_dir, str(target_dir)),
    )


def test_repair_classifies_facts_and_deduplicates_dates(spark, repaired):
    _, target_dir, outcomes_df = repaired
    assert collect_sorted_rows(
        outcomes_df.select("transaction_id", "date_id", "outcome")
    ) == [
        (1, 20240101, "copy"),
        (1, 20240101, "kept"),
        *[(2, 20240101, "conflict")] * 3,
        (3, 7, "orphan"),
        (3, 20240101, "kept"),
        (4, 20240102, "copy"),
        (4, 20240102, "kept"),
        (5, 20240102, "orphan"),
    ]
    assert collect_sorted_rows(open_star(spark, target_dir)[DIM_DATE]) == [
        (20240101, *MONDAY),
        (20240102, *TUESDAY),
    ]


def test_repair_is_idempotent(spark, repaired):
    _, target_dir, outcomes_df = repaired
    rerun_df = loads.warehouse_repair(spark, target_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        outcomes_df.filter("outcome = 'kept'")
    )


def test_in_place_repair_is_rejected(spark, repaired):
    _, target_dir, _ = repaired
    with pytest.raises(FileExistsError):
        loads.warehouse_repair(spark, target_dir, location=target_dir)


def test_validation_rejects_key_violations_and_missing_rows(spark, repaired):
    source, target = (open_star(spark, folder) for folder in repaired[:2])
    quarantine_df = Warehouse(spark, repaired[1])[FACT_QUARANTINE].read()
    invalid_stars = {
        "primary key": target.with_table(FACT_SALES, target.sales.union(target.sales)),
        "foreign key": target.with_table(DIM_STORE, target[DIM_STORE].limit(0)),
        "rows and revenue": target.with_table(
            FACT_SALES, target.sales.filter("transaction_id > 1")
        ),
    }
    for message, star in invalid_stars.items():
        with pytest.raises(RuntimeError, match=message):
            validate_repair(source, star, quarantine_df)


def test_salted_key_is_deduplicated_to_one_fact(
    spark, tmp_path, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    source_dir = write_star(
        tmp_path,
        [make_fact_row(0)] * 500
        + [make_fact_row(order_id) for order_id in range(1, 1000)],
    )
    outcome_counts = (
        classify_facts(open_star(spark, source_dir)).groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcome_counts) == [("copy", 499), ("kept", 1000)]


def test_repair_handles_empty_fact_table(spark, tmp_path):
    assert loads.warehouse_repair(spark, write_star(tmp_path, [])).count() == 0
