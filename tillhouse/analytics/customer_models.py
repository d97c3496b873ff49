"""Customer behaviour models, trained with MLlib on one row per customer."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, expr, lit

from tillhouse.analytics.customers import customer_profiles, get_customer_purchases
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

# Log-transform the features so that a few very heavy buyers don't dominate the fit.
_FEATURES = [
    f"log1p(greatest({name}, 0))" for name in ("recency_days", "frequency", "monetary")
]

# Accept a clustering once it leaves at most this fraction of the variance unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.4
_MAX_KMEANS_RUNS = 12


def repeat_purchase_model(star: Star, horizon_days: int = 180) -> DataFrame:
    """Predict each customer's ``probability`` of buying again within the horizon.

    The last ``horizon_days`` of history provide the ``bought_again`` label. An unregularised
    logistic regression is trained on recency, frequency and spend before that window.
    """
    purchases = get_customer_purchases(star)
    cutoff = purchases.agg(date_sub(F.max("full_date"), horizon_days)).scalar()
    with_days_before = purchases.withColumn(
        "days_before", datediff(cutoff, "full_date")
    )
    customers = materialize(
        with_days_before.groupBy("customer_id")
        .agg(
            expr("min(IF(days_before >= 0, days_before, NULL)) AS recency_days"),
            expr(
                "count(DISTINCT IF(days_before >= 0, transaction_id, NULL)) AS frequency"
            ),
            expr("sum(IF(days_before >= 0, total_sale, NULL)) AS monetary"),
            expr("bool_or(days_before < 0) AS bought_again"),
        )
        .filter("frequency > 0")
    )
    has_both_classes = customers.selectExpr(
        "min(bought_again) <> max(bought_again)"
    ).first()[0]
    if not has_both_classes:
        return customers.selectExpr("*", "double(bought_again) AS probability")

    training_df = customers.select(
        "*",
        expr("double(bought_again) AS label"),
        array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
    )
    model = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-10).fit(training_df)
    return model.transform(training_df).select(
        *customers.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def customer_segments(star: Star, segments: int = 5) -> DataFrame:
    """Assign each customer profile a k-means ``segment`` using standardised RFM features."""
    profiles = customer_profiles(star)
    feature_stats = profiles.selectExpr(
        *(
            f"array(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), NULL))"
            for x in _FEATURES
        )
    ).first()
    scaled_features = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    scaled_df = profiles.withColumn(
        "point", expr(f"array({', '.join(scaled_features)})")
    )
    points = materialize(scaled_df.groupBy("point").count())
    distances = ", ".join(
        " + ".join(
            f"pow(point[{dim}] - {float(x)!r}D, 2)" for dim, x in enumerate(centroid)
        )
        for centroid in _fit_centroids(points, segments, len(scaled_features))
    )
    return scaled_df.withColumn("distances", expr(f"array({distances})")).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _fit_centroids(
    points: DataFrame, segments: int, num_features: int
) -> list[tuple[float, ...]]:
    """Fit k-means to count-weighted distinct points, retrying poor fits with a new seed."""
    num_points, num_customers = points.agg(count("*"), F.sum("count")).first()
    if num_points <= segments:
        return sorted(tuple(row.point) for row in points.take(segments))

    training_df = points.select(
        array_to_vector(col("point")).alias("features"), "count"
    )
    fits = []
    for seed in range(_MAX_KMEANS_RUNS):
        kmeans = KMeans(k=segments, weightCol="count", seed=seed, maxIter=100, tol=0.01)
        model = kmeans.fit(training_df)
        empty_clusters = segments - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_variance = model.summary.trainingCost / (
            num_customers * num_features
        )
        fits.append(
            (
                empty_clusters,
                unexplained_variance,
                sorted(map(tuple, model.clusterCenters())),
            )
        )
        if not empty_clusters and unexplained_variance <= _MAX_UNEXPLAINED_VARIANCE:
            break
    return min(fits)[2]
