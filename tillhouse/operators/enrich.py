"""Join order lines to the product and customer master data, and validate them for loading.

Order lines have no price, store or supplier; all three come from the product master. Every
function accepts batch or streaming lines, along with the lookup tables built by
`cleanse.clean_products` and `cleanse.clean_customers`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators import cleanse
from tillhouse.operators.joins import lookup, prefilter_by_ids
from tillhouse.operators.keys import drop_repeats, first_per_key
from tillhouse.operators.sizing import is_small
from tillhouse.schemas import CUSTOMER_FIELDS, PRODUCT_FIELDS
from tillhouse.session import map_concurrently
from tillhouse.sources.files import ZSTD_OPTIONS
from tillhouse.sources.scratch import materialize

# Business key of a sale; later lines with the same key are duplicates.
SALE_KEY = ("order_id", "product_id")

# Reject reasons and their SQL conditions, in priority order: the first match applies.
REJECT_REASONS = {
    "malformed": "malformed",
    "bad_id": """order_id IS NULL OR product_id IS NULL OR customer_id IS NULL
                 OR (product_known AND supplier_id IS NULL)""",
    "unknown_product": "NOT product_known",
    "bad_date": "order_ts IS NULL",
    "bad_quantity": "quantity IS NULL",
    "bad_price": "sale IS NULL",
}

_SOURCING_COLUMNS = ("supplier_id", "supplier_name", "store_id", "store_name")
_PRODUCT_VALIDATION_COLUMNS = ("product_id", "product_price", "supplier_id", "store_id")


class MasterData(NamedTuple):
    """Product and customer lookup tables, each with one typed row per id."""

    products: DataFrame
    customers: DataFrame

    @classmethod
    def from_raw(cls, products: DataFrame, customers: DataFrame) -> MasterData:
        return cls(cleanse.clean_products(products), cleanse.clean_customers(customers))

    def snapshot(self) -> MasterData:
        """Eagerly materialize and measure both tables so that later steps see the same rows."""

        def materialize_and_measure(master: DataFrame) -> DataFrame:
            is_small(master := materialize(master, **ZSTD_OPTIONS))
            return master

        return _MaterializedMasterData(
            *map_concurrently(self.products.sparkSession, materialize_and_measure, self)
        )

    def needed_for(self, lines: DataFrame) -> MasterData:
        """Apply `prefilter_master` to both tables for the given lines."""
        return MasterData(
            prefilter_master(self.products, lines, "product_id"),
            prefilter_master(self.customers, lines, "customer_id"),
        )


class _MaterializedMasterData(MasterData):
    """Master data that is already materialized."""

    def snapshot(self) -> MasterData:
        return self

    def _replace(self, **changes: DataFrame) -> MasterData:
        return MasterData(*self)._replace(**changes)


def prefilter_master(master: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Prefilter a large master table by the ids that a batch of raw lines references.

    The master is scanned once for the whole batch, and later joins read only the result.
    """
    if is_small(master):
        return master
    return materialize(
        prefilter_by_ids(master, cleanse.cast_types(lines), key), **ZSTD_OPTIONS
    )


def select_validation_columns(products: DataFrame) -> DataFrame:
    """Select only the columns `validate` needs, so far larger product tables can be broadcast."""
    projected = products.select(*_PRODUCT_VALIDATION_COLUMNS)
    return projected if is_small(projected) else materialize(projected, **ZSTD_OPTIONS)


def enrich_products(
    lines: DataFrame, products: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Add price, supplier, store, any name columns and ``product_known`` to typed lines."""
    fields = (
        name
        for name in PRODUCT_FIELDS
        if name in (*_PRODUCT_VALIDATION_COLUMNS, *products.columns)
    )
    product_lookup = products.selectExpr(*fields, "true AS matched")
    joined = lookup(lines, product_lookup, "product_id", strategy=strategy)
    return joined.selectExpr(
        "* EXCEPT (matched)", "matched IS NOT NULL AS product_known"
    )


def enrich_customers(
    lines: DataFrame,
    customers: DataFrame,
    strategy: str = "auto",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add name, gender and ``customer_known`` to typed lines, keeping unmatched lines."""
    customer_lookup = customers.selectExpr(*CUSTOMER_FIELDS, "true AS matched")
    joined = lookup(
        lines, customer_lookup, "customer_id", strategy=strategy, traffic=traffic
    )
    return joined.selectExpr(
        "* EXCEPT (matched)", "matched IS NOT NULL AS customer_known"
    )


def validate(
    lines: DataFrame, products: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Cast and price raw lines, and add ``reject_reason``, which is null for valid lines.

    Raw text that can be rebuilt from the typed values is dropped before the product join and
    restored afterwards, so a shuffle carries each field only once, in its most compact form.
    """
    typed = cleanse.parse_order_dates(cleanse.cast_types(cleanse.flag_malformed(lines)))
    compacted = cleanse.compact_raw_text(typed)
    joined = cleanse.restore_raw_text(enrich_products(compacted, products, strategy))
    ordered_columns = dict.fromkeys(["product_id", *typed.columns, *joined.columns])
    priced = cleanse.with_sale_amount(joined.select(*ordered_columns))
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_REASONS.items()
    )
    return priced.selectExpr(
        "* EXCEPT (malformed, product_known)",
        f"CASE {when_clauses} END AS reject_reason",
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("reject_reason IS NULL").drop("raw", "reject_reason")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw values and reject reason."""
    rejected = validated.filter("reject_reason IS NOT NULL")
    return rejected.selectExpr("arrival_no", "raw.*", "reject_reason")


def deduplicate_sales(
    accepted: DataFrame, *columns: str, cheap: bool = False
) -> DataFrame:
    """Return the key, ``arrival_no`` and ``columns`` of the first accepted line per sale key.

    Set ``cheap`` if the input is cheap to rescan; only duplicated lines are then shuffled in full.
    """
    lines = accepted.selectExpr(*SALE_KEY, "arrival_no", *columns)
    return (drop_repeats if cheap else first_per_key)(lines, SALE_KEY, "arrival_no")


def enrich(lines: DataFrame, masters: MasterData, strategy: str = "auto") -> DataFrame:
    """Return all accepted lines, including duplicates, with product and customer attributes."""
    accepted = accepted_lines(validate(lines, masters.products, strategy))
    return enrich_customers(
        accepted, masters.customers, strategy, cleanse.cast_types(lines)
    )


def enrich_outer(lines: DataFrame, masters: MasterData) -> DataFrame:
    """Left join all well-formed lines to the product and customer masters.

    ``sale`` is 0 where it can't be computed. Supplier and store columns are set to empty strings.
    """
    typed = cleanse.cast_types(cleanse.flag_malformed(lines).filter("NOT malformed"))
    priced = cleanse.with_sale_amount(enrich_products(typed, masters.products))
    enriched = enrich_customers(priced, masters.customers, traffic=typed)
    defaults = dict.fromkeys(_SOURCING_COLUMNS, lit("")) | {
        "sale": expr("coalesce(sale, 0)")
    }
    return project_enriched(enriched.withColumns(defaults))


def project_enriched(enriched: DataFrame) -> DataFrame:
    """Project enriched lines to the flat schema used by downstream systems."""
    arrival_columns = ["arrival_no"] if "arrival_no" in enriched.columns else []
    return enriched.selectExpr(
        *arrival_columns,
        "order_id",
        "order_date",
        "product_id",
        "product_name",
        "product_price",
        "customer_id",
        "customer_name",
        "gender",
        "quantity",
        *_SOURCING_COLUMNS,
        "sale",
    )
