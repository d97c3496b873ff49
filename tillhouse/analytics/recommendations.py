"""Recommend products that a customer hasn't bought yet, ranked by peer group purchases.

A customer's *signature* is the product whose purchase count most exceeds the count expected from
its share of all sales. Customers with the same signature form a peer group. A product's score is
the fraction of peers who bought it, smoothed towards its overall purchase rate when the group is
small. Every customer therefore has a personalised score for every product, with no cutoff. The
exact top k are always among the products bought by a peer and the most popular products, so the
cost is linear in the number of purchases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.analytics.customers import get_customer_purchases
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_sums, top_k
from tillhouse.operators.sizing import repartition_by_key, task_count
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

# Smoothing strength: the overall purchase rate carries the weight of this many peers.
PRIOR_PEERS = 20

_RANKS_PER_BLOCK = 10_000
# Size multiplier: votes and candidates outnumber the purchases, whose narrow rows compress well.
_GROWTH = 6


def customer_recommendations(
    star: Star, before_year: int = 2024, k: int = 10, prior_peers: float = PRIOR_PEERS
) -> DataFrame:
    """Return each customer's top ``k`` new products, based on purchases before ``before_year``."""
    if prior_peers <= 0:
        raise ValueError("prior_peers must be positive")
    training_df = get_customer_purchases(star).filter(
        f"year(full_date) < {before_year:d}"
    )
    purchase_key = ["customer_id", "product_id"]
    purchases = materialize(
        training_df.groupBy(purchase_key).agg(expr("count(*) AS lines"))
    )
    popularity = _rank_products_by_popularity(purchases)
    tasks = task_count(purchases, _GROWTH)
    customers = _summarize_customers(purchases, popularity, tasks)
    peer_rankings = _rank_products_by_peer_group(
        purchases, customers, popularity, k, prior_peers, tasks
    )

    ranks = _expand_candidate_ranks(customers, "customer_id", k, tasks)
    candidates = lookup(
        ranks,
        peer_rankings,
        ["signature", "place"],
        "inner",
        spread_by=["customer_id"],
        tasks=tasks,
    )
    candidates, purchased = (
        repartition_by_key(df, tasks, *purchase_key) for df in (candidates, purchases)
    )
    unpurchased = candidates.join(purchased, purchase_key, "left_anti")
    recommendations = top_k(unpurchased, ["place"], k, per=["customer_id"])
    return recommendations.select("customer_id", "rank", "product_id", "score")


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers``, rank by buyers (``place``) and ``line_share`` of sales."""
    totals = purchases.groupBy("product_id").agg(
        expr("count(*) AS buyers"), expr("sum(lines) AS lines")
    )
    ranked = with_running_sums(
        totals, ["-buyers", "product_id"], {"place": "1", "sold": "lines"}
    )
    line_share = "lines / sold_total AS line_share"
    return materialize(ranked.selectExpr("product_id", "buyers", "place", line_share))


def _summarize_customers(
    purchases: DataFrame, popularity: DataFrame, tasks: int | None
) -> DataFrame:
    """Return each customer's ``products`` count and ``signature``; ties go to the lower id."""
    totals = purchases.groupBy("customer_id").agg(expr("sum(lines) AS all_lines"))
    inner_join = partial(lookup, how="inner", tasks=tasks)
    with_totals = inner_join(purchases, totals, "customer_id", spread_by=["product_id"])
    enriched = inner_join(
        with_totals,
        popularity,
        "product_id",
        traffic=purchases,
        spread_by=["customer_id"],
    )
    sort_key = "struct(all_lines * line_share - lines, product_id)"
    return materialize(
        enriched.groupBy("customer_id").agg(
            expr("count(*) AS products"),
            expr(f"min({sort_key}).product_id AS signature"),
        )
    )


def _rank_products_by_peer_group(
    purchases: DataFrame,
    customers: DataFrame,
    popularity: DataFrame,
    k: int,
    prior_peers: float,
    tasks: int | None,
) -> DataFrame:
    """Return the ``score`` and rank (``place``) of every candidate product for each signature."""
    peer_groups = customers.groupBy("signature").agg(
        expr("count(*) AS peers"), expr("max(products) AS products")
    )
    inner_join = partial(lookup, how="inner", tasks=tasks)
    popular = inner_join(
        _expand_candidate_ranks(peer_groups, "signature", k, tasks), popularity, "place"
    )
    peer_purchases = inner_join(
        purchases, customers, "customer_id", spread_by=["product_id"]
    )
    votes = peer_purchases.selectExpr("signature", "product_id", "1 AS vote").union(
        popular.selectExpr("signature", "product_id", "0")
    )
    votes = materialize(
        votes.groupBy("signature", "product_id").agg(expr("sum(vote) AS votes"))
    )
    enriched = inner_join(
        votes, popularity.drop("place"), "product_id", spread_by=["signature"]
    )
    enriched = inner_join(
        enriched, peer_groups, "signature", traffic=votes, spread_by=["product_id"]
    )
    prior = prior_peers * col("buyers") / customers.count()
    score = ((col("votes") + prior) / (col("peers") + prior_peers)).alias("score")
    scored = enriched.select("signature", "product_id", score)
    ranked = with_running_sums(
        scored, ["-score", "product_id"], {"place": "1"}, ["signature"], tasks
    )
    return materialize(ranked.drop("place_total"))


def _expand_candidate_ranks(
    df: DataFrame, key: str, k: int, tasks: int | None
) -> DataFrame:
    """Explode each row into ranks 1 to ``products + k``, enough to cover ``k`` new products."""
    max_rank = f"products + {k:d}"
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, {max_rank}, {_RANKS_PER_BLOCK})) AS block_start"
    ).repartition(*([tasks] if tasks else []), key, "block_start")
    block_end = f"least(block_start + {_RANKS_PER_BLOCK} - 1, {max_rank})"
    return blocks.selectExpr(
        "*", f"explode(sequence(block_start, {block_end})) AS place"
    )
