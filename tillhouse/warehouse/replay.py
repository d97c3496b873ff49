"""Reprocess quarantined lines after the master data has been updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators import enrich
from tillhouse.operators.keys import first_per_key, insert_if_absent
from tillhouse.operators.star import build_star
from tillhouse.schemas import REJECTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import new_label
from tillhouse.warehouse.load import StarLoader


def replay_rejects(
    loader: StarLoader, reasons: Sequence[str] = ("unknown_product",)
) -> DataFrame:
    """Revalidate the lines quarantined for ``reasons`` against the loader's master data.

    Lines that now pass are loaded and removed from the quarantine; the rest remain with an updated
    reason. The quarantine is rewritten last, so an interrupted replay loses no lines, and a rerun
    skips facts that were already loaded.

    Returns each retried line's ``outcome``: ``recovered``, ``duplicate`` or the new reject reason.
    """
    label = new_label("replay")
    quarantine = loader.warehouse[REJECTS]
    parts = quarantine.parts()
    rejects = quarantine.read_parts(parts)
    should_retry = col("reject_reason").isin(*reasons)
    retried = materialize(
        enrich.validate(
            rejects.filter(should_retry).drop("reject_reason"), loader.masters.products
        )
    )
    outcomes = materialize(
        _build_replay_outcomes(retried, loader.star().sales, loader.fact_key)
    )
    recovered = build_star(
        enrich.accepted_lines(retried), loader.masters, loader.fact_key
    )
    loader.write_star(recovered, label)
    quarantine.replace(
        rejects.filter(~should_retry).union(enrich.rejected_lines(retried)),
        label,
        parts,
    )
    return outcomes


def _build_replay_outcomes(
    retried: DataFrame, existing_facts: DataFrame, fact_key: Sequence[str]
) -> DataFrame:
    lines = retried.selectExpr("*", "order_id AS transaction_id")
    candidate_keys = enrich.accepted_lines(lines).select(*fact_key, "arrival_no")
    recovered = insert_if_absent(
        first_per_key(candidate_keys, fact_key, "arrival_no"), existing_facts, fact_key
    ).selectExpr("*", "true AS recovered")
    return lines.join(recovered, [*fact_key, "arrival_no"], "left").selectExpr(
        "arrival_no",
        "order_id",
        "product_id",
        "coalesce(reject_reason, IF(recovered, 'recovered', 'duplicate')) AS outcome",
        "IF(recovered, sale, NULL) AS total_sale",
    )
