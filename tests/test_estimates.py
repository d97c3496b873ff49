"""Validate sketches against exact results, and models against reference fits and holdout data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.tables import create_df, collect_rows, collect_sorted_rows
from tillhouse.analytics import customer_models, forecast, recommendations, sketches
from tillhouse.operators.star import Star
from tillhouse.plans import estimates
from tillhouse.plans.customers_sql import CUSTOMER_RFM, PURCHASES
from tillhouse.plans.reports_sql import DATED_SALES
from tillhouse.schemas import DIM_DATE, FACT_SALES, Layout
from tillhouse.sources.dataset import Dataset

PROFILE_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary"]


@pytest.fixture(params=["ordinary", "odd"])
def data(request, test_data, odd_data) -> str:
    return odd_data if request.param == "odd" else str(test_data / "sf0.01")


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def filter_star_table(spark, data_dir: str, spec: Layout, condition: str) -> Star:
    star = Dataset(spark, data_dir).star()
    return star.with_table(spec, star[spec].where(condition))


def compute_log_features(customers_pdf: pd.DataFrame) -> np.ndarray:
    return np.log1p(
        customers_pdf[PROFILE_COLUMNS[1:]].astype(float).clip(lower=0).to_numpy()
    )


def test_distinct_customers_are_within_five_percent(spark, data):
    expected = fetch_sql_rows(
        data,
        f"""{PURCHASES} SELECT store_id, year, count(*), count(DISTINCT customer_id) FROM purchases
        GROUP BY CUBE (store_id, year) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""",
    )
    actual = collect_sorted_rows(estimates.approx_distinct_customers(spark, data))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=3)) for row in expected
    ]


def test_store_overlap_is_within_five_percent_of_the_union(spark, data):
    expected = fetch_sql_rows(
        data,
        """WITH stores AS (SELECT store_id, list(DISTINCT customer_id) AS ids FROM dw_sales
                           WHERE customer_id IS NOT NULL GROUP BY 1)
        SELECT a.store_id AS one, b.store_id AS other, list_unique(a.ids || b.ids),
               len(list_intersect(a.ids, b.ids))
        FROM stores a JOIN stores b ON a.store_id < b.store_id ORDER BY 1, 2""",
    )
    assert collect_sorted_rows(
        estimates.approx_store_customer_overlap(spark, data)
    ) == [
        (*row[:2], *(pytest.approx(n, abs=max(3, row[2] / 20)) for n in row[2:]))
        for row in expected
    ]


def test_store_overlap_is_accurate_at_high_cardinality(spark):
    id_ranges = {1: (0, 300_000), 2: (200_000, 500_000), 3: (600_000, 900_000)}
    store_dfs = [
        spark.range(*bounds).selectExpr(f"{store_id}L", "id")
        for store_id, bounds in id_ranges.items()
    ]
    sales_df = (
        store_dfs[0]
        .union(store_dfs[1])
        .union(store_dfs[2])
        .toDF("store_id", "customer_id")
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(sketches.store_customer_overlap(sales_df))
    ]
    np.testing.assert_allclose(
        actual, [(500_000, 100_000), (600_000, 0), (600_000, 0)], atol=15_000
    )
    assert np.min(actual) >= 0


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    quarters = fetch_sql_rows(
        data,
        f"""SELECT year, quarter, list(value ORDER BY value) FROM (
            SELECT year, quarter, sum(total_sale) AS value FROM {DATED_SALES}
            GROUP BY year, quarter, transaction_id) GROUP BY 1, 2""",
    )
    values_by_quarter = {
        (year, quarter): sorted_values for year, quarter, sorted_values in quarters
    }
    actual = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, data))
    assert [row[:3] for row in actual] == [
        (*quarter, percentile)
        for quarter in sorted(values_by_quarter)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for year, quarter, percentile, n, estimate in actual:
        sorted_values = values_by_quarter[year, quarter]
        min_rank = max(1, math.floor((percentile - 0.5) * n / 100))
        max_rank = min(n, math.ceil((percentile + 0.5) * n / 100))
        assert (
            n == len(sorted_values)
            and sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        )


def test_forecast_matches_least_squares_fit(spark, data):
    daily_pdf = run_sql(
        data,
        f"SELECT store_id, full_date, sum(total_sale)::DOUBLE AS y FROM {DATED_SALES} GROUP BY ALL",
    ).to_pandas(date_as_object=False)
    history_pdf = (
        daily_pdf.pivot(index="full_date", columns="store_id", values="y")
        .asfreq("D")
        .fillna(0)
    )
    days = pd.date_range(history_pdf.index[0], periods=len(history_pdf) + 28)
    month_dummies = [days.month == month for month in range(2, 13)]
    features = np.column_stack(
        [np.ones(len(days)), range(len(days)), days.weekday >= 5, *month_dummies]
    )
    weights, rss, *_ = np.linalg.lstsq(features[:-28], history_pdf.to_numpy())

    actual = collect_sorted_rows(estimates.store_revenue_forecast(spark, data))
    assert [row[:2] for row in actual] == [
        (s, d.date()) for s in history_pdf for d in days[-28:]
    ]
    expected = zip(
        (features[-28:] @ weights).T.ravel(), np.sqrt(rss / len(history_pdf)).repeat(28)
    )
    np.testing.assert_allclose(
        [row[2:] for row in actual], list(expected), rtol=1e-7, atol=1e-7
    )


def test_forecast_is_empty_with_insufficient_history(spark, odd_data):
    star = filter_star_table(spark, odd_data, DIM_DATE, "cal_year = 2024")
    assert collect_rows(forecast.store_revenue_forecast(star)) == []


def test_repeat_purchase_probability_matches_maximum_likelihood_fit(spark, data):
    expected = run_sql(
        data,
        f"""{PURCHASES},
        aged AS (SELECT *, (SELECT max(full_date) - 180 FROM purchases) - full_date AS age
                 FROM purchases)
        SELECT customer_id, min(age)::INT AS recency_days,
               count(DISTINCT transaction_id) AS frequency,
               sum(total_sale)::DECIMAL(28,2) AS monetary,
               customer_id IN (SELECT customer_id FROM aged WHERE age < 0) AS bought_again
        FROM aged WHERE age >= 0 GROUP BY customer_id""",
    )
    actual = estimates.repeat_purchase_model(spark, data).toArrow()
    assert_tables_equal(actual.drop_columns("probability"), expected)

    customers_pdf = actual.to_pandas()
    features = np.column_stack(
        [np.ones(len(customers_pdf)), compute_log_features(customers_pdf)]
    )
    weights = np.zeros(4)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (customers_pdf.bought_again - fitted)
        weights += np.linalg.solve(
            features.T * (fitted * (1 - fitted)) @ features, gradient
        )
    np.testing.assert_allclose(customers_pdf.probability, fitted, rtol=0.002)


def test_repeat_purchase_handles_single_class(spark, odd_data):
    star = filter_star_table(spark, odd_data, FACT_SALES, "customer_id = 1")
    assert [
        row[-2:] for row in collect_rows(customer_models.repeat_purchase_model(star))
    ] == [(True, 1)]


def test_repeat_purchase_handles_perfect_separation(spark, odd_data):
    star = filter_star_table(spark, odd_data, FACT_SALES, "customer_id BETWEEN 1 AND 4")
    predictions = [
        row[-2:] for row in collect_rows(customer_models.repeat_purchase_model(star))
    ]
    assert {bought_again for bought_again, _ in predictions} == {True, False}
    assert all(
        probability == pytest.approx(int(label), abs=0.01)
        for label, probability in predictions
    )


def test_segments_converge_to_compact_clusters(spark, data):
    actual = estimates.customer_segments(spark, data).toArrow()
    assert_tables_equal(
        actual.select(PROFILE_COLUMNS),
        run_sql(data, CUSTOMER_RFM).select(PROFILE_COLUMNS),
    )
    customers_pdf = actual.to_pandas()
    log_features = compute_log_features(customers_pdf)
    labels = customers_pdf.segment.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("customers", [1, 3, 6])
def test_segment_count_is_capped_by_customer_count(spark, odd_data, customers):
    star = filter_star_table(
        spark, odd_data, FACT_SALES, f"customer_id BETWEEN 1 AND {customers}"
    )
    segments = [
        row[-1] for row in collect_rows(customer_models.customer_segments(star))
    ]
    assert set(segments) == set(range(min(customers, 5)))


def split_purchase_history(data_dir: str) -> tuple[pd.DataFrame, set[tuple]]:
    """Return the pre-2024 customer-product matrix and the holdout pairs from 2024 onward."""
    purchases_pdf = run_sql(data_dir, f"{PURCHASES} FROM purchases").to_pandas()
    is_train = purchases_pdf.full_date < date(2024, 1, 1)
    train_matrix = (
        pd.crosstab(
            purchases_pdf.customer_id[is_train], purchases_pdf.product_id[is_train]
        )
        > 0
    )
    return train_matrix, set(
        zip(purchases_pdf.customer_id[~is_train], purchases_pdf.product_id[~is_train])
    )


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    train_matrix, holdout = split_purchase_history(data_dir)
    by_popularity = train_matrix[
        train_matrix.sum().sort_values(ascending=False, kind="stable").index
    ]
    baseline = {
        (c, p)
        for c, purchased in by_popularity.iterrows()
        for p in purchased.index[~purchased][:10]
    }
    actual = {
        (row[0], row[2])
        for row in collect_rows(estimates.customer_recommendations(spark, data_dir))
    }
    assert len(actual) == len(baseline)
    assert len(actual & holdout) > len(baseline & holdout)


def test_recommendations_match_top_k_of_full_ranking(spark, odd_data):
    star = Dataset(spark, odd_data).star()
    train_matrix, _ = split_purchase_history(odd_data)
    top_k = collect_sorted_rows(recommendations.customer_recommendations(star))
    # A k above the product count scores every product. Holdout years must not affect the result.
    train_star = filter_star_table(spark, odd_data, DIM_DATE, "cal_year < 2024")
    full_ranking = collect_sorted_rows(
        recommendations.customer_recommendations(train_star, k=900)
    )
    assert top_k == [row for row in full_ranking if row[1] <= 10]
    assert full_ranking == sorted(
        full_ranking, key=lambda row: (row[0], -row[3], row[2])
    )
    unpurchased_pairs = [
        (c, p)
        for c, purchased in train_matrix.iterrows()
        for p in purchased.index[~purchased]
    ]
    assert sorted((row[0], row[2]) for row in full_ranking) == unpurchased_pairs


def test_recommendations_reflect_peer_group_purchases(spark, odd_data):
    star = Dataset(spark, odd_data).star()
    date_id = star[DIM_DATE].where("cal_year < 2024").first().date_id
    # Customers 1 and 2 favour product 10; customers 3 to 5 favour product 20.
    purchases = {
        1: [10, 10, 10, 11],
        2: [10],
        3: [20, 20, 20, 21],
        4: [20, 20, 20, 21],
        5: [20],
    }
    rows = [
        (customer_id, product_id, date_id)
        for customer_id, product_ids in purchases.items()
        for product_id in product_ids
    ]
    sales_df = create_df(
        spark, rows, customer_id="bigint", product_id="bigint", date_id="bigint"
    )
    peer_star = star.with_table(FACT_SALES, sales_df)
    top_k = collect_sorted_rows(
        recommendations.customer_recommendations(peer_star, k=1, prior_peers=1)
    )
    assert top_k[1] == (2, 1, 11, pytest.approx((1 + 1 / 5) / 3))
    assert top_k[4] == (5, 1, 21, pytest.approx((2 + 2 / 5) / 4))
