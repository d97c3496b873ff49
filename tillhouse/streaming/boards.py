"""Materialized views that are refreshed incrementally on every micro-batch, including late data.

Each batch is deduplicated against a ledger of all previous sales, and each view then stores only
the resulting changes. Every write uses the batch label as its idempotency key, so a replayed batch
completes any missing writes without repeating the others.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import calendar, money
from tillhouse.operators import cleanse, enrich
from tillhouse.operators.joins import lookup, prefilter_by_ids
from tillhouse.operators.keys import materialize_if_large, insert_if_absent
from tillhouse.operators.pairs import basket_pairs
from tillhouse.operators.ranking import top_k
from tillhouse.operators.sizing import repartition_by_key, task_count
from tillhouse.operators.visits import customer_visits, time_slot
from tillhouse.schemas import AMOUNT_TYPE, REVENUE_TYPE, Layout
from tillhouse.session import map_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import StoredTable, id_block_partition
from tillhouse.streaming.runner import for_each_batch
from tillhouse.streaming.totals import RetractableRows, RunningTotals
from tillhouse.warehouse.compaction import merge_small_parts

LEDGER = Layout(
    "ledger",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "received_at": "timestamp_ntz",
        "order_ts": "timestamp_ntz",
        "customer_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "sale": AMOUNT_TYPE,
    },
    key=enrich.SALE_KEY,
)


class MicroBatch(NamedTuple):
    """The inputs to a view update. ``earlier_sales`` covers at least every order in the batch."""

    label: str
    validated: DataFrame
    new_sales: DataFrame
    earlier_sales: DataFrame
    products: DataFrame

    def touched(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the rows that match a new sale on ``id_column``."""
        ids = self.new_sales.select(id_column).distinct()
        return lookup(
            prefilter_by_ids(rows, self.new_sales, id_column),
            ids,
            id_column,
            "left_semi",
        )

    def orders(self) -> DataFrame:
        """Return all sales of the orders that this batch adds to, with an ``is_new`` flag."""
        existing_sales = self.touched(self.earlier_sales, "order_id").selectExpr(
            "*", "false AS is_new"
        )
        return existing_sales.unionByName(
            self.new_sales.selectExpr("*", "true AS is_new")
        )


class MaterializedView(ABC):
    """An incrementally maintained result, persisted under a directory."""

    @abstractmethod
    def update(self, batch: MicroBatch) -> None:
        """Apply a micro-batch to the view. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the view as of the last completed batch."""


def start_view_refresh(
    views: Sequence[MaterializedView],
    stream: DataFrame,
    products: DataFrame,
    folder: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that refreshes ``views`` from a stream of raw order lines.

    The views share the ledger and checkpoint in ``folder``, so a restart must pass the same views.
    """
    products = materialize(products)
    ledger = StoredTable(folder, LEDGER, id_block_partition("order_id"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        merge_small_parts(ledger, label)
        batch_products = enrich.prefilter_master(products, batch_df, "product_id")
        validated = enrich.validate(
            batch_df, enrich.select_validation_columns(batch_products)
        )
        existing_sales = ledger.read_near(cleanse.cast_types(batch_df), before=label)
        accepted = enrich.accepted_lines(validated).select(
            "arrival_no", *LEDGER.columns
        )
        accepted = materialize_if_large(accepted, existing_sales, LEDGER.key)
        sales = enrich.deduplicate_sales(accepted, *LEDGER.attributes, cheap=True)
        ledger.append(insert_if_absent(sales, existing_sales, LEDGER.key), label)
        batch = MicroBatch(
            label, validated, ledger.written_by(label), existing_sales, batch_products
        )
        map_concurrently(folder.spark, lambda view: view.update(batch), views)

    return for_each_batch(stream, process_batch, str(folder / "_progress"), interval)


class LoadReconciliation(MaterializedView):
    """Counts of loaded, duplicate and rejected lines per received date."""

    def __init__(self, folder: Location):
        key = {"received_date": "date", "outcome": "string"}
        measures = {"line_count": "bigint", "amount": REVENUE_TYPE}
        self.account = RunningTotals(
            folder, Layout("load_account", key | measures, tuple(key))
        )

    def update(self, batch: MicroBatch) -> None:
        # Count every accepted line as a duplicate, then reclassify each new sale as loaded.
        outcomes = batch.validated.selectExpr(
            "date(received_at) AS received_date",
            "coalesce(reject_reason, 'duplicate') AS outcome",
            "1 AS line_count",
            "IF(reject_reason IS NULL, sale, NULL) AS amount",
        )
        adjustments = batch.new_sales.selectExpr(
            "date(received_at)", "stack(2, 'duplicate', -1, -sale, 'loaded', 1, sale)"
        )
        self.account.add(outcomes.union(adjustments), batch.label)

    def read(self) -> DataFrame:
        return self.account.read()


class HourlyRevenue(MaterializedView):
    """Sale count, distinct orders, quantity and revenue per store and hour of order time."""

    def __init__(self, folder: Location):
        key = {"store_id": "bigint", "hour_start": "timestamp_ntz"}
        count_columns = dict.fromkeys(
            ("sale_count", "order_count", "total_quantity"), "bigint"
        )
        spec = Layout(
            "hourly_revenue",
            key | count_columns | {"revenue": REVENUE_TYPE},
            tuple(key),
        )
        self.hours = RunningTotals(folder, spec)

    def update(self, batch: MicroBatch) -> None:
        hour_start = calendar.truncate_to_hour("order_ts").alias("hour_start")
        by_order = batch.orders().groupBy("store_id", hour_start, "order_id")
        deltas = by_order.agg(
            expr("count_if(is_new) AS sale_count"),
            expr("int(bool_and(is_new)) AS order_count"),
            expr("sum(IF(is_new, quantity, 0)) AS total_quantity"),
            expr("sum(IF(is_new, sale, 0)) AS revenue"),
        )
        self.hours.add(deltas, batch.label)

    def read(self) -> DataFrame:
        return self.hours.read()


class TopProducts(MaterializedView):
    """The top ``k`` product names by revenue per month, ranked separately for weekdays and weekends.

    Product returns can move a name back into the top ``k``, so totals for all names are also stored.
    """

    PERIOD = {"year": "int", "month": "int", "weekday_indicator": "string"}

    def __init__(self, folder: Location, k: int = 5):
        self.k = k
        key = self.PERIOD | {"product_name": "string"}
        measures = {"sale_count": "bigint", "total_revenue": REVENUE_TYPE}
        self.totals = RunningTotals(
            folder, Layout("product_totals", key | measures, tuple(key))
        )
        ranking_schema = self.PERIOD | {
            "rank": "int",
            "product_name": "string",
            "total_revenue": REVENUE_TYPE,
        }
        self.leaders = StoredTable(folder, Layout("top_products", ranking_schema))

    def update(self, batch: MicroBatch) -> None:
        period_columns = list(self.PERIOD)
        sales = batch.new_sales.select(
            expr("year(order_ts) AS year"),
            expr("month(order_ts) AS month"),
            calendar.weekday_indicator("order_ts").alias("weekday_indicator"),
            "product_id",
            expr("1 AS sale_count"),
            expr("sale AS total_revenue"),
        )
        self.totals.add(
            lookup(sales, batch.products, "product_id", "inner"), batch.label
        )

        # Safe to broadcast: there are at most 24 periods in each of 9999 years.
        changed_periods = broadcast(sales.select(*period_columns).distinct())
        totals = self.totals.read(
            only=lambda rows: rows.join(changed_periods, period_columns, "left_semi")
        )
        reranked = top_k(
            totals, ["-total_revenue", "product_name"], self.k, per=period_columns
        )
        unchanged = self.leaders.read().join(
            changed_periods, period_columns, "left_anti"
        )
        self.leaders.replace(
            unchanged.unionByName(reranked.drop("sale_count")), batch.label
        )

    def read(self) -> DataFrame:
        return self.leaders.read()


class DailySpikes(MaterializedView):
    """Days on which a product's revenue exceeded ``factor`` times its mean over previous days.

    A late-arriving sale changes the mean for all later days, so alerts are recomputed from the daily
    totals for every product with a new sale.
    """

    # Size multiplier: daily totals compress very well, and each task sorts and aggregates them twice.
    _GROWTH = 4

    def __init__(self, folder: Location, factor: float = 2):
        self.factor = factor
        key = {"product_id": "bigint", "full_date": "date"}
        measures = {"sale_count": "bigint", "daily_total": REVENUE_TYPE}
        self.days = RunningTotals(
            folder, Layout("product_days", key | measures, tuple(key))
        )
        alert_schema = key | {
            "daily_total": REVENUE_TYPE,
            "earlier_days": "bigint",
            "earlier_avg": "double",
        }
        self.alerts = RetractableRows(folder, "spike_alerts", alert_schema)

    def update(self, batch: MicroBatch) -> None:
        product_ids = materialize(batch.new_sales.select("product_id").distinct())

        def filter_to_batch_products(rows: DataFrame) -> DataFrame:
            # The join, aggregation and window share one shuffle by product. Rows per product are bounded
            # by the number of dates, so no salting is needed. A semi join would be pushed below the shuffle.
            candidates = prefilter_by_ids(rows, product_ids, "product_id")
            num_tasks = task_count(rows, self._GROWTH)
            return repartition_by_key(candidates, num_tasks, "product_id").join(
                product_ids.hint("merge"), "product_id"
            )

        deltas = batch.new_sales.selectExpr(
            "product_id",
            "date(order_ts) AS full_date",
            "1 AS sale_count",
            "sale AS daily_total",
        )
        self.days.add(deltas, batch.label)
        window = """OVER (PARTITION BY product_id ORDER BY full_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        daily_totals = self.days.read(only=filter_to_batch_products).selectExpr(
            "*",
            f"count(*) {window} AS earlier_days",
            f"sum(daily_total) {window} AS earlier_total",
        )
        spikes = daily_totals.filter(
            money.exceeds_mean(
                "daily_total", "earlier_total", "earlier_days", self.factor
            )
        ).withColumn("earlier_avg", money.safe_divide("earlier_total", "earlier_days"))
        self.alerts.revise(
            self.alerts.read(only=filter_to_batch_products), spikes, batch.label
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class BasketPairs(MaterializedView):
    """Product co-occurrence counts: the number of orders containing each pair of products."""

    def __init__(self, folder: Location):
        key = {"product1_id": "bigint", "product2_id": "bigint"}
        spec = Layout("basket_pairs", key | {"frequency": "bigint"}, tuple(key))
        self.pairs = RunningTotals(folder, spec)

    def update(self, batch: MicroBatch) -> None:
        order_items = materialize(
            batch.orders().select("order_id", "product_id", "is_new")
        )
        new_pairs = basket_pairs(
            order_items, ["order_id"], "product_id", fresh="is_new"
        ).selectExpr(
            "least(product_id1, product_id2) AS product1_id",
            "greatest(product_id1, product_id2) AS product2_id",
            "1 AS frequency",
        )
        self.pairs.add(new_pairs, batch.label)

    def read(self) -> DataFrame:
        return self.pairs.read()


class CustomerVisits(MaterializedView):
    """Each customer's sales, sessionized into shopping visits.

    A new sale can only extend or merge visits that overlap its own or an adjacent time slot. Only
    those are recomputed, however long the customer's history is. Their sales come from a timeline
    table that is partitioned and sorted by slot, so only the relevant time ranges are read.
    """

    # Each timeline partition covers about six months.
    _BLOCK_BITS = 13

    def __init__(self, folder: Location):
        time_columns = dict.fromkeys(("visit_start", "visit_end"), "timestamp_ntz")
        count_columns = dict.fromkeys(
            ("sale_count", "order_count", "store_count"), "bigint"
        )
        visit_schema = (
            {"customer_id": "bigint"}
            | time_columns
            | count_columns
            | {"revenue": REVENUE_TYPE}
        )
        self.visits = RetractableRows(folder, "customer_visits", visit_schema)
        sale_columns = ("customer_id", "order_ts", "order_id", "store_id", "sale")
        timeline_schema = {"slot": "bigint"} | {
            name: LEDGER.types[name] for name in sale_columns
        }
        spec = Layout("visit_timeline", timeline_schema, key=("slot", "customer_id"))
        self.timeline = StoredTable(
            folder, spec, id_block_partition("slot", self._BLOCK_BITS)
        )

    def update(self, batch: MicroBatch) -> None:
        join_keys = ["customer_id", "slot"]
        new_sales = batch.new_sales.withColumn("slot", time_slot("order_ts"))
        new_sales = new_sales.select(self.timeline.layout.columns)
        visit_slot = explode(sequence(time_slot("visit_start"), time_slot("visit_end")))
        affected_slots = new_sales.selectExpr(
            "customer_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )

        def filter_affected_visits(visits: DataFrame) -> DataFrame:
            exploded_visits = prefilter_by_ids(
                visits, new_sales, "customer_id"
            ).withColumn("slot", visit_slot)
            return exploded_visits.join(
                affected_slots.distinct(), join_keys, "left_semi"
            )

        merge_small_parts(self.timeline, batch.label)
        self.timeline.append(new_sales, batch.label)
        stale_visits = materialize(self.visits.read(only=filter_affected_visits))
        existing_sales = self.sales_at(
            stale_visits.select("customer_id", visit_slot.alias("slot")), batch.label
        )
        self.visits.revise(
            stale_visits,
            customer_visits(materialize(new_sales.union(existing_sales))),
            batch.label,
        )

    def sales_at(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read the stored sales that match the ``customer_id`` and ``slot`` pairs in ``keys_df``."""
        slot_sales = prefilter_by_ids(
            self.timeline.read_near(keys_df, before), keys_df, "slot"
        )
        matched = prefilter_by_ids(slot_sales, keys_df, "customer_id").join(
            keys_df, keys_df.columns, "left_semi"
        )
        return matched.select(self.timeline.layout.columns)

    def read(self) -> DataFrame:
        return self.visits.read()
