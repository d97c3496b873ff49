"""Test that loads can be rerun or interrupted without losing or duplicating data."""

from __future__ import annotations
from pathlib import Path

import pytest

from tests import small_shop
from tests.tables import collect_sorted_rows
from tillhouse.operators import enrich
from tillhouse.operators.keys import insert_if_absent
from tillhouse.operators.star import build_star
from tillhouse.plans import loads
from tillhouse.schemas import DIM_PRODUCT, DIM_STORE, FACT_SALES, STAR_TABLES
from tillhouse.sources import jdbc, table
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import catalog
from tillhouse.warehouse.load import StarLoader, validate_and_materialize
from tillhouse.warehouse.publish import list_archived_folders
from tillhouse.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    return small_shop.write(tmp_path_factory.mktemp("files"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_fact_totals(warehouse: Warehouse) -> tuple:
    return tuple(
        warehouse.star().sales.selectExpr("count(*)", "sum(total_sale)").first()
    )


def test_dimension_merge_is_idempotent(spark, odd_data, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(loads.dim_store_merge(spark, odd_data, str(tmp_path)))
        for _ in range(2)
    )
    assert any(inserted for *_, inserted in first_run)
    assert second_run == [(*fields, False) for *fields, _ in first_run]


def test_adopt_raises_if_table_is_already_loaded(spark, odd_data, warehouse):
    star = Dataset(spark, odd_data).star()
    warehouse[DIM_STORE].append(star[DIM_STORE], "load")
    with pytest.raises(ValueError, match="already loaded"):
        warehouse.adopt(star)


def test_catalog_reset_empties_tables_and_archives_data(
    spark, odd_data, tmp_path, folder
):
    location = str(tmp_path / "shop")
    loads.warehouse_create(spark, odd_data, "shop", location)
    written_files = [
        file.relative_to(location) for file in Path(location).rglob("*.parquet")
    ]
    with pytest.raises(Exception, match="already exists"):
        catalog.create_warehouse(spark, "shop", location)
    catalog.create_warehouse(spark, "shop", location, reset=True)
    assert all(spark.table(f"shop.{spec.name}").isEmpty() for spec in STAR_TABLES)
    (archive_dir,) = list_archived_folders(folder)
    assert written_files and all(
        Path(archive_dir, file).exists() for file in written_files
    )


def test_jdbc_round_trip_preserves_edge_case_names(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    master_data = dataset.masters().snapshot()
    star = build_star(
        enrich.accepted_lines(
            validate_and_materialize(dataset.feed(), master_data.products)
        ),
        master_data,
    )
    with jdbc.embedded_database(spark) as database:
        jdbc.write_star_jdbc(star, database)
        for spec in (DIM_PRODUCT, FACT_SALES):
            assert collect_sorted_rows(
                database.read(spark, spec.name)
            ) == collect_sorted_rows(star[spec])
