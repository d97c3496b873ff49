"""Migrate a legacy star schema into a new warehouse that satisfies its key constraints.

Each source fact is assigned one outcome:

- ``orphan``: a foreign key has no matching dimension row. A null (anonymous) customer is allowed.
- ``conflict``: facts with the same order and product differ, so none of them can be trusted.
- ``copy``: an exact duplicate of the retained fact.
- ``kept``: written to the new fact table. All other outcomes are quarantined.

Orphans are left unchanged. Other facts are rekeyed to yyyymmdd date ids before comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from tillhouse.functions import calendar
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.star import Star
from tillhouse.schemas import DIM_DATE, DIMENSIONS, FACT_SALES, Layout
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import audit
from tillhouse.warehouse.publish import claim_output_folder
from tillhouse.warehouse.store import ADOPTED, Warehouse

FACT_QUARANTINE = Layout("fact_quarantine", FACT_SALES.types | {"outcome": "string"})


def repair_star(source: Star, warehouse: Warehouse) -> DataFrame:
    """Migrate ``source`` to a new or empty folder and return each fact as written, with its outcome.

    The new fact table is committed last, and only after it passes `validate_repair`.
    """
    spark = warehouse.spark
    fact_table = warehouse[FACT_SALES]
    quarantine = warehouse[FACT_QUARANTINE]
    claim_output_folder(warehouse.location)

    def validate_staged(staged: DataFrame) -> None:
        validate_repair(
            source, warehouse.star().with_table(FACT_SALES, staged), quarantine.read()
        )

    with scratch_scope(spark):
        dimensions = source.with_table(DIM_DATE, deduplicate_dates(source[DIM_DATE]))
        classified, _ = run_concurrently(
            spark,
            lambda: classify_facts(source),
            lambda: warehouse.adopt(dimensions, DIMENSIONS),
        )
        quarantine.append(classified.filter("outcome <> 'kept'"), ADOPTED)
        valid_facts = fact_table.with_partitions(classified.filter("outcome = 'kept'"))
        fact_table.replace(
            valid_facts.hint("rebalance", *fact_table.partitions),
            ADOPTED,
            check=validate_staged,
        )
    return (
        fact_table.read()
        .selectExpr(*FACT_SALES.columns, "'kept' AS outcome")
        .union(quarantine.read())
    )


def deduplicate_dates(dates: DataFrame) -> DataFrame:
    """Keep one row per day, rekeyed to yyyymmdd. Prefer the row with that id, else the lowest id."""
    canonical_id = calendar.date_id("full_date")
    ranked = dates.withColumn(
        "preference", struct(col("date_id") != canonical_id, "date_id")
    )
    deduplicated = first_per_key(ranked, ["full_date"], "preference")
    return deduplicated.withColumn("date_id", canonical_id).select(*DIM_DATE.columns)


def classify_facts(star: Star) -> DataFrame:
    """Return every fact with its ``outcome``.

    Duplicates are detected from the key columns alone and resolved with aggregations and salted
    joins, so no single task holds all the rows of a skewed key.
    """
    flagged = materialize(_resolve_references(star))
    orphans = flagged.filter("orphan").selectExpr(
        *FACT_SALES.columns, "'orphan' AS outcome"
    )
    matched = flagged.filter("NOT orphan").drop("orphan")
    key = FACT_SALES.key
    duplicate_keys = materialize(
        matched.groupBy(*key).count().filter("count > 1").select(*key)
    )
    unique_facts = lookup(matched, duplicate_keys, key, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    resolved_duplicates = _resolve_duplicate_keys(
        lookup(matched, duplicate_keys, key, "left_semi")
    )
    return orphans.unionByName(unique_facts).unionByName(resolved_duplicates)


def _resolve_references(star: Star) -> DataFrame:
    """Add an ``orphan`` flag to the facts and rekey non-orphans to yyyymmdd date ids."""
    facts, orphan_conditions = star.sales, []
    for dimension in DIMENSIONS:
        (key,) = dimension.key
        new_id = calendar.date_id("full_date") if dimension is DIM_DATE else col(key)
        id_mapping = star[dimension].select(key, new_id.alias(f"new_{key}"))
        facts = lookup(facts, id_mapping, key, traffic=star.sales)
        orphan_conditions.append(f"({key} IS NOT NULL AND new_{key} IS NULL)")
    flagged = facts.withColumn("orphan", expr(" OR ".join(orphan_conditions)))
    rekeyed = flagged.withColumn("date_id", expr("IF(orphan, date_id, new_date_id)"))
    return rekeyed.select(*FACT_SALES.columns, "orphan")


def _resolve_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Assign an outcome to each fact that shares its primary key with another."""
    # Materialize the nondeterministic ids so every read distinguishes identical rows the same way.
    duplicates = materialize(
        duplicates.withColumn("row_no", monotonically_increasing_id())
    )
    conflict_conditions = (
        f"NOT min({name}) <=> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in FACT_SALES.attributes
    )
    groups = duplicates.groupBy(*FACT_SALES.key).agg(
        expr("min(row_no) AS keeper"),
        expr(" OR ".join(conflict_conditions)).alias("differ"),
    )
    return lookup(
        duplicates, groups, FACT_SALES.key, "inner", spread_by=["row_no"]
    ).selectExpr(
        *FACT_SALES.columns,
        "CASE WHEN differ THEN 'conflict' WHEN row_no = keeper THEN 'kept' ELSE 'copy' END outcome",
    )


def validate_repair(source: Star, repaired: Star, quarantine: DataFrame) -> None:
    """Raise if a key is violated, or if repaired and quarantined facts don't reconcile with the source."""

    def compute_totals(df: DataFrame) -> tuple:
        return tuple(df.selectExpr("count(*)", "sum(total_sale)").first())

    pk_violation, fk_violation, before, after = run_concurrently(
        repaired.sales.sparkSession,
        lambda: audit.check_primary_keys(repaired).first(),
        lambda: audit.check_foreign_keys(repaired).first(),
        lambda: compute_totals(source.sales),
        lambda: compute_totals(
            repaired.sales.select("total_sale").union(quarantine.select("total_sale"))
        ),
    )
    if pk_violation:
        raise RuntimeError(
            f"a primary key doesn't hold after the repair: {pk_violation}"
        )
    if fk_violation:
        raise RuntimeError(
            f"a foreign key doesn't hold after the repair: {fk_violation}"
        )
    if before != after:
        raise RuntimeError(
            f"rows and revenue were {before}, and are {after} after the repair"
        )
