"""An incrementally refreshed warehouse summary table of revenue by store and quarter."""

from __future__ import annotations

from tillhouse.operators.olap import sum_revenue
from tillhouse.schemas import DIM_DATE, DIM_STORE, FACT_SALES, REVENUE_TYPE, Layout
from tillhouse.streaming.totals import RunningTotals
from tillhouse.warehouse.store import Warehouse

STORE_DAYS = Layout(
    "store_day_sales",
    {
        "store_id": "bigint",
        "date_id": "bigint",
        "fact_rows": "bigint",
        "revenue": REVENUE_TYPE,
    },
    key=("store_id", "date_id"),
)
STORE_QUARTERS = Layout(
    "store_quarterly_sales",
    {"store_name": "string", "quarter": "int", "total_quarterly_sales": REVENUE_TYPE},
    key=("store_name", "quarter"),
)

_CHECKPOINT_LABEL_PREFIX = "facts-up-to-"


def refresh_store_quarterly_sales(warehouse: Warehouse) -> None:
    """Refresh the summary table, reading only the facts added since the last refresh.

    Totals are stored by store id and date id and joined to the dimensions on every refresh. A
    late-arriving order therefore updates its own quarter, and an existing fact is included once its
    missing store or date arrives. If compaction has merged unprocessed facts with processed ones,
    the totals are fully recomputed.
    """
    fact_table = warehouse[FACT_SALES]
    daily_totals = RunningTotals(warehouse.location, STORE_DAYS)
    processed_versions = [
        int(part.label.removeprefix(_CHECKPOINT_LABEL_PREFIX))
        for part in daily_totals.table.history()
        if part.label.startswith(_CHECKPOINT_LABEL_PREFIX)
    ]
    label = f"{_CHECKPOINT_LABEL_PREFIX}{fact_table.version()}"
    select_exprs = (*STORE_DAYS.key, "1 AS fact_rows", "total_sale AS revenue")
    if processed_versions and not fact_table.was_rewritten_after(
        processed_versions[-1]
    ):
        daily_totals.add(
            fact_table.added_after(processed_versions[-1]).selectExpr(*select_exprs),
            label,
        )
    else:
        daily_totals.restart(fact_table.read().selectExpr(*select_exprs), label)

    quarters_df = (
        warehouse[DIM_DATE].read().selectExpr("date_id", "cal_quarter AS quarter")
    )
    joined_df = (
        daily_totals.read()
        .join(warehouse[DIM_STORE].read(), "store_id")
        .join(quarters_df, "date_id")
    )
    summary_df = joined_df.groupBy(*STORE_QUARTERS.key).agg(
        sum_revenue("revenue", "total_quarterly_sales")
    )
    warehouse[STORE_QUARTERS].replace(summary_df, label)
