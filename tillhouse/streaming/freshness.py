"""Data freshness metrics for the continuous load: throughput, latency and backlog."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import calendar
from tillhouse.schemas import REJECTS, Layout
from tillhouse.sources.landing import Landing
from tillhouse.streaming.load import load_batch
from tillhouse.streaming.runner import for_each_batch
from tillhouse.warehouse.compaction import merge_small_parts
from tillhouse.warehouse.load import StarLoader

FRESHNESS = Layout(
    "load_freshness",
    {
        "last_arrival_no": "bigint",
        "line_count": "bigint",
        "rejected_lines": "bigint",
        "load_seconds": "double",
        "lines_per_second": "double",
        "mean_delay_seconds": "double",
        "max_delay_seconds": "double",
        "backlog_lines": "bigint",
        "backlog_minutes": "bigint",
    },
    key=("last_arrival_no",),
)


def start_monitored_load(
    landing: Landing,
    loader: StarLoader,
    interval: str | None = None,
    name: str = "feed",
) -> StreamingQuery:
    """Start the continuous load, appending a metrics row to ``load_freshness`` after each batch.

    A line's delay is measured from when its file landed to when its batch's facts were committed.
    The backlog is the data that landed after the batch, reported as a line count and as the span of
    its received times in minutes.
    """
    metrics_table = loader.warehouse[FRESHNESS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        started_at = time.time()
        load_batch(loader, batch_df.drop("landed"), label)
        committed_at = time.time()
        (
            line_count,
            first_arrival_no,
            last_arrival_no,
            mean_landed_at,
            first_landed_at,
        ) = batch_df.selectExpr(
            "count(*)",
            "min(arrival_no)",
            "max(arrival_no)",
            "avg(landed)",
            "min(landed)",
        ).first()
        if not line_count:
            return
        in_batch = col("arrival_no").between(first_arrival_no, last_arrival_no)
        metrics = {
            "last_arrival_no": last_arrival_no,
            "line_count": line_count,
            "rejected_lines": loader.warehouse[REJECTS]
            .read_near(batch_df)
            .filter(in_batch)
            .count(),
            "load_seconds": committed_at - started_at,
            "lines_per_second": line_count / (committed_at - started_at),
            "mean_delay_seconds": committed_at - mean_landed_at,
            "max_delay_seconds": committed_at - first_landed_at,
        }
        metric_columns = {
            key: lit(value).cast(FRESHNESS.types[key]) for key, value in metrics.items()
        }
        merge_small_parts(metrics_table, label)
        metrics_table.append(
            _measure_backlog(landing, last_arrival_no).withColumns(metric_columns),
            label,
        )

    landed_expr = "unix_millis(_metadata.file_modification_time) / 1000 AS landed"
    stream = landing.stream().selectExpr("*", landed_expr)
    return for_each_batch(
        stream, process_batch, loader.warehouse.progress_folder(name), interval
    )


def _measure_backlog(landing: Landing, last_arrival_no: int) -> DataFrame:
    backlog_df = landing.landed().filter(f"arrival_no > {last_arrival_no}")
    span_minutes = calendar.minutes_between("min(received_at)", "max(received_at)")
    return backlog_df.agg(
        count("*").alias("backlog_lines"),
        coalesce(span_minutes, lit(0)).alias("backlog_minutes"),
    )
