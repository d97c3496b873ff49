"""Daily revenue forecasts per store, using a linear trend with month and weekend effects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.olap import aggregate_sales
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

# Two full years are needed to separate trend from seasonality.
MIN_HISTORY_DAYS = 730


def store_revenue_forecast(star: Star, horizon_days: int = 28) -> DataFrame:
    """Return a least-squares ``forecast`` per store and future day, with the in-sample ``rmse``.

    The history spans the first to the last sale date across all stores, and days without sales
    count as 0. Spark first aggregates the facts to one total per store and day, so each store's
    fit receives at most one row per day of history.
    """
    daily_revenue = materialize(
        aggregate_sales(star, ["store_id", "full_date"]).selectExpr(
            "store_id", "unix_date(full_date) AS day", "double(revenue) AS revenue"
        )
    )
    first_day, last_day = daily_revenue.agg(F.min("day"), F.max("day")).first()
    history_days = 0 if first_day is None else last_day - first_day + 1

    def forecast_store(store_sales: pa.Table) -> pa.Table:
        day_index = np.arange(history_days + horizon_days)
        dates = (first_day + day_index).astype("datetime64[D]")
        month = dates.astype("datetime64[M]").astype(int) % 12
        # One-hot encoding all twelve months is equivalent to an intercept plus eleven dummies.
        features = np.column_stack(
            [np.eye(12)[month], ~np.is_busday(dates), day_index / history_days]
        )
        x_train = features[:history_days]
        x_future = features[history_days:]
        revenue = np.zeros(history_days)
        revenue[store_sales["day"].to_numpy() - first_day] = store_sales[
            "revenue"
        ].to_numpy()
        coefficients = np.linalg.solve(x_train.T @ x_train, x_train.T @ revenue)
        rmse = np.sqrt(np.mean((revenue - x_train @ coefficients) ** 2))
        return pa.table(
            {
                "store_id": pa.repeat(store_sales["store_id"][0], horizon_days),
                "forecast_date": dates[history_days:],
                "forecast": x_future @ coefficients,
                "rmse": np.full(horizon_days, rmse),
            }
        )

    by_store = daily_revenue.filter(lit(history_days >= MIN_HISTORY_DAYS)).groupBy(
        "store_id"
    )
    return by_store.applyInArrow(
        forecast_store,
        "store_id bigint, forecast_date date, forecast double, rmse double",
    )
