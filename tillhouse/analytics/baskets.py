"""Market basket analysis: association rules, frequent itemsets and co-purchase graph metrics.

A basket is the set of distinct products in one transaction, regardless of quantity.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions import money
from tillhouse.operators import graph
from tillhouse.operators.joins import lookup
from tillhouse.operators.olap import sum_revenue
from tillhouse.operators.pairs import Baskets, basket_pairs, both_directions
from tillhouse.operators.sizing import repartition_by_key, task_count
from tillhouse.schemas import AMOUNT_TYPE
from tillhouse.sources.scratch import materialize


def _min_basket_count(min_support: float, baskets: Baskets) -> int:
    """Convert a support threshold to a minimum basket count, avoiding floating-point error."""
    return max(1, math.ceil(Fraction(str(min_support)) * baskets.count))


def _pairs_with_product_counts(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return `Baskets.shared` with each product's basket count as ``baskets1`` and ``baskets2``."""
    with baskets.in_bounded_tasks():
        counts = materialize(baskets.shared(min_baskets, with_self=True))
    product_counts = materialize(
        counts.filter("product_id1 = product_id2").drop("product_id2")
    )
    pairs = counts.filter("product_id1 <> product_id2")
    for side in "12":
        side_counts = product_counts.toDF(f"product_id{side}", f"baskets{side}")
        pairs = lookup(pairs, side_counts, f"product_id{side}", "inner", traffic=counts)
    return pairs


def basket_size_profile(sales: DataFrame) -> DataFrame:
    """Return order counts and revenue by basket size."""
    order_lines = repartition_by_key(
        sales, task_count(sales), "transaction_id", "product_id"
    )
    orders = order_lines.groupBy("transaction_id").agg(
        expr("count(DISTINCT product_id) AS basket_size"),
        expr("sum(total_sale) AS order_value"),
        expr("min(store_id) <> max(store_id) AS multi_store"),
    )
    totals_by_size = materialize(
        orders.groupBy("basket_size").agg(
            expr("count(*) AS transactions"),
            sum_revenue("order_value"),
            expr("count_if(multi_store) AS multi_store_transactions"),
        )
    )
    total_transactions = totals_by_size.agg(F.sum("transactions")).scalar()
    return totals_by_size.select(
        "basket_size",
        "transactions",
        (col("transactions") / total_transactions).alias("transaction_share"),
        "revenue",
        money.safe_divide("revenue", "transactions").alias("mean_value"),
        "multi_store_transactions",
    )


def bundle_rules(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for pairs found in at least ``min_baskets`` baskets.

    Each pair yields one association rule in each direction.
    """
    pairs = _pairs_with_product_counts(baskets, min_baskets)
    directed_pairs = pairs.selectExpr(
        """stack(2, product_id1, product_id2, baskets1, baskets2,
                    product_id2, product_id1, baskets2, baskets1)
           AS (product_id, partner_id, own_baskets, partner_baskets)""",
        "pair_baskets",
    )
    return directed_pairs.selectExpr(
        "product_id",
        "partner_id",
        "pair_baskets",
        f"pair_baskets / {baskets.count} AS support",
        "pair_baskets / own_baskets AS confidence",
        f"(pair_baskets / own_baskets) / (partner_baskets / {baskets.count}) AS lift",
    )


def bundle_partners(baskets: Baskets, products: DataFrame, k: int = 3) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with each pair's combined price.

    Ties are broken by ID. Only products listed in ``products`` are considered.
    """
    with baskets.in_bounded_tasks():
        top_partners = materialize(
            baskets.holding(products.select("product_id")).best_partners(k)
        )
    partner_details = products.selectExpr(
        "product_id AS partner_id",
        "product_name AS partner_name",
        "product_price AS partner_price",
    )
    return (
        lookup(top_partners, partner_details, "partner_id", "inner")
        .join(products, "product_id")
        .selectExpr(
            "product_id",
            "rank",
            "partner_id",
            "partner_name",
            "pair_baskets",
            f"CAST(product_price + partner_price AS {AMOUNT_TYPE}) AS bundle_price",
        )
    )


def frequent_pairs(baskets: Baskets, min_support: float = 0.003) -> DataFrame:
    """Return the product pairs that meet ``min_support``.

    Infrequent products are pruned before pairing. At most (mean basket size / ``min_support``)
    products remain, so the number of candidate pairs is bounded however long the history is.
    """
    min_count = _min_basket_count(min_support, baskets)
    pairs = baskets.common(min_count).shared(min_count)
    return pairs.selectExpr(
        "product_id1 AS product1_id",
        "product_id2 AS product2_id",
        "pair_baskets AS frequency",
        f"{baskets.count}L AS basket_count",
    )


def frequent_bundles(
    baskets: Baskets, min_baskets: int = 10, min_support: float = 0.0001
) -> DataFrame:
    """Return all itemsets of two or more products that meet both thresholds, with no size limit.

    An itemset is stored as its highest product ID plus a prefix (``stem``) of the other IDs. As in
    Apriori, each pass adds one product: within a basket, two frequent itemsets with the same prefix
    are joined into a candidate, so infrequent itemsets are never extended.
    """
    min_count = max(min_baskets, _min_basket_count(min_support, baskets))
    bundle_exprs = ("string(product_id1) AS stem", "product_id2 AS product_id")
    bundle_key = ["stem", "product_id"]

    with baskets.in_bounded_tasks():
        pairs = materialize(baskets.common(min_count).shared(min_count))
    levels = [pairs.selectExpr(*bundle_exprs, "pair_baskets AS baskets")]
    occurrences = baskets.occurrences(pairs).selectExpr("transaction_id", *bundle_exprs)
    while max_per_prefix := _max_bundles_per_prefix(levels[-1]):
        same_prefix_pairs = basket_pairs(
            materialize(occurrences),
            ["transaction_id", "stem"],
            "product_id",
            widest=max_per_prefix if baskets.wide_ids else baskets.tile_items,
            tile_items=baskets.tile_items,
        )
        candidates = same_prefix_pairs.selectExpr(
            "transaction_id",
            "concat(stem, ',', product_id1) AS stem",
            "product_id2 AS product_id",
        )
        counts = candidates.groupBy(*bundle_key).agg(expr("count(*) AS baskets"))
        levels.append(materialize(counts.filter(f"baskets >= {min_count}")))
        occurrences = lookup(candidates, levels[-1], bundle_key, "left_semi")

    return reduce(DataFrame.union, levels).selectExpr(
        "concat(stem, ',', product_id) AS product_ids",
        "array_size(split(stem, ',')) + 1 AS bundle_size",
        "baskets",
        f"baskets / {baskets.count} AS support",
    )


def _max_bundles_per_prefix(bundles: DataFrame) -> int | None:
    """Return the maximum number of bundles that share a prefix.

    Returns None if no prefix is shared, in which case no larger frequent bundle exists.
    """
    return (
        bundles.groupBy("stem")
        .count()
        .filter("count > 1")
        .agg(F.max("count"))
        .first()[0]
    )


def product_families(
    baskets: Baskets, min_baskets: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_baskets`` baskets, and those make up at
    least ``min_share`` of each product's baskets.
    """
    pairs = _pairs_with_product_counts(baskets, min_baskets)
    meets_min_share = f"pair_baskets >= {min_share}BD * greatest(baskets1, baskets2)"
    with baskets.in_bounded_tasks():
        linked_pairs = materialize(pairs.filter(meets_min_share))
    degrees = both_directions(linked_pairs).groupBy("product_id").count()
    sold_products = baskets.lines.select("product_id").distinct()
    nodes = sold_products.join(degrees, "product_id", "left").selectExpr(
        "product_id AS node", "coalesce(count, 0) AS link_count"
    )
    edges = linked_pairs.selectExpr("product_id1 AS a", "product_id2 AS b")
    with baskets.in_bounded_tasks():
        components = materialize(graph.connected_components(nodes, edges))
    return components.selectExpr(
        "node AS product_id",
        "component AS family_id",
        "component_size AS family_size",
        "link_count",
    )


def product_centrality(baskets: Baskets, min_baskets: int = 2) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    edges = both_directions(baskets.shared(min_baskets)).toDF(
        "node", "target", "weight"
    )
    with baskets.in_bounded_tasks():
        return graph.page_rank(edges).withColumnRenamed("node", "product_id")
