"""Explicit schemas for the raw inputs and the star schema tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Layout:
    """A table definition: its name, columns with their SQL types, and primary key."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"
REVENUE_TYPE = "decimal(28,2)"

# Fields of the three CSV file types, in column order.
TRANSACTION_FIELDS = ("order_id", "order_date", "product_id", "quantity", "customer_id")
PRODUCT_FIELDS = (
    "product_id",
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)
CUSTOMER_FIELDS = ("customer_id", "customer_name", "gender")

TRANSACTION_FEED = Layout(
    "transaction_feed",
    {
        "arrival_no": "bigint",
        "received_at": "timestamp_ntz",
        **text_columns(*TRANSACTION_FIELDS),
    },
    key=("arrival_no",),
)
PRODUCT_MASTER = Layout(
    "product_master",
    {"row_no": "bigint", **text_columns(*PRODUCT_FIELDS)},
    key=("row_no",),
)
CUSTOMER_MASTER = Layout(
    "customer_master",
    {"row_no": "bigint", **text_columns(*CUSTOMER_FIELDS)},
    key=("row_no",),
)
CSV_LINES = Layout(
    "csv_lines",
    {
        "file_no": "bigint",
        "line_no": "bigint",
        "file_kind": "string",
        "line_text": "string",
    },
    key=("file_no", "line_no"),
)

DIM_CUSTOMER = Layout(
    "dim_customer",
    {"customer_id": "bigint", "customer_name": "string", "gender": "string"},
    key=("customer_id",),
)
DIM_PRODUCT = Layout(
    "dim_product",
    {"product_id": "bigint", "product_name": "string", "product_price": PRICE_TYPE},
    key=("product_id",),
)
DIM_STORE = Layout(
    "dim_store", {"store_id": "bigint", "store_name": "string"}, key=("store_id",)
)
DIM_SUPPLIER = Layout(
    "dim_supplier",
    {"supplier_id": "bigint", "supplier_name": "string"},
    key=("supplier_id",),
)
DIM_DATE = Layout(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "cal_day": "int",
        "cal_month": "int",
        "cal_quarter": "int",
        "cal_year": "int",
        "season": "string",
        "weekday_indicator": "string",
    },
    key=("date_id",),
)
FACT_SALES = Layout(
    "fact_sales",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "date_id": "bigint",
        "supplier_id": "bigint",
        "quantity": "int",
        "price": PRICE_TYPE,
        "total_sale": AMOUNT_TYPE,
    },
    key=("transaction_id", "product_id"),
)
REJECTS = Layout(
    "rejects",
    {"arrival_no": "bigint", **text_columns(*TRANSACTION_FIELDS, "reject_reason")},
    key=("arrival_no",),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
