"""Product, supplier and market basket analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, catalogue
from tillhouse.operators.pairs import Baskets
from tillhouse.schemas import DIM_SUPPLIER, PRODUCT_MASTER
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.store import open_star


def product_revenue_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share."""
    return catalogue.product_revenue_ranking(open_star(spark, path))


def product_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct each product's price periods from the fact table, with sales at each price."""
    return catalogue.product_price_history(open_star(spark, path))


def product_sales_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compute each product's multi-year sales trend, adjusted for seasonality."""
    return catalogue.product_sales_trend(open_star(spark, path))


def master_price_drift(spark: SparkSession, path: str) -> DataFrame:
    """Find products whose warehouse price differs from the master price and revalue their sales."""
    data = Dataset(spark, path)
    return catalogue.master_price_drift(data.star(), data.products())


def unsold_products(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Find catalogue products with no sales in the given year."""
    data = Dataset(spark, path)
    return catalogue.unsold_products(data.star(), data.products(), year)


def supplier_identity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group supplier ids that are linked by shared names (entity resolution)."""
    data = Dataset(spark, path)
    return catalogue.supplier_identity_groups(
        data.read(PRODUCT_MASTER), data.read(DIM_SUPPLIER)
    )


def basket_size_profile(spark: SparkSession, path: str) -> DataFrame:
    """Compute order count and revenue by basket size (number of products per order)."""
    return baskets.basket_size_profile(open_star(spark, path).sales)


def _read_baskets(spark: SparkSession, path: str) -> Baskets:
    return Baskets.of(open_star(spark, path).sales)


def bundle_rules(spark: SparkSession, path: str, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for product pairs repeatedly bought together."""
    return baskets.bundle_rules(_read_baskets(spark, path), min_baskets)


def bundle_partners(spark: SparkSession, path: str, limit: int = 3) -> DataFrame:
    """Return the top co-purchased products for each product, with the bundle price."""
    star = open_star(spark, path)
    return baskets.bundle_partners(Baskets.of(star.sales), star.products, limit)


def frequent_bundles(
    spark: SparkSession, path: str, min_baskets: int = 10, min_support: float = 0.0001
) -> DataFrame:
    """Find all frequent itemsets of two or more products."""
    return baskets.frequent_bundles(
        _read_baskets(spark, path), min_baskets, min_support
    )


def approx_frequent_pairs(
    spark: SparkSession, path: str, min_support: float = 0.003
) -> DataFrame:
    """Find the most frequent product pairs when the dataset is too large to count every pair."""
    return baskets.frequent_pairs(_read_baskets(spark, path), min_support)


def product_families(spark: SparkSession, path: str) -> DataFrame:
    """Group products into families connected by strong mutual affinity."""
    return baskets.product_families(_read_baskets(spark, path))


def product_centrality(spark: SparkSession, path: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(_read_baskets(spark, path))
