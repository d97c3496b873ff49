"""Maintain the product lookup table by upserting newer exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.keys import upsert
from tillhouse.schemas import PRICE_TYPE, PRODUCT_FIELDS, Layout
from tillhouse.sources.table import new_label
from tillhouse.warehouse.store import Warehouse

PRODUCT_LOOKUP = Layout(
    "product_lookup",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_price": PRICE_TYPE,
        "supplier_id": "bigint",
        "supplier_name": "string",
        "store_id": "bigint",
        "store_name": "string",
        "change": "string",
    },
    key=("product_id",),
)


def merge_products(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Upsert a cleaned product export into the lookup table and return the updated table.

    ``change`` records how this merge affected each product. Readers see the previous version
    until the new one is committed.
    """
    table = warehouse[PRODUCT_LOOKUP]
    parts = table.parts()
    current = table.read_parts(parts).selectExpr(*PRODUCT_FIELDS)
    table.replace(
        upsert(current, export, PRODUCT_LOOKUP.key), new_label("merge"), parts
    )
    return table.read()
