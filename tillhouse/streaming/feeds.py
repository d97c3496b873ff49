"""Publish enriched order lines as a continuous feed for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import enrich
from tillhouse.operators.enrich import MasterData
from tillhouse.schemas import Layout
from tillhouse.sources.files import Location
from tillhouse.sources.table import StoredTable
from tillhouse.streaming.runner import for_each_batch


def stream_enrich(
    lines: DataFrame, masters: MasterData, lenient: bool = False
) -> DataFrame:
    """Denormalize the accepted lines (all well-formed lines if ``lenient``) with master data.

    On a stream this is a stateless stream-static join, so it works with any Spark sink.
    """
    if lenient:
        return enrich.enrich_outer(lines, masters)
    return enrich.project_enriched(enrich.enrich(lines, masters))


class PublishedFeed:
    """Appends a stream's enriched lines to the table ``folder/lines`` exactly once.

    Master data is snapshotted at startup and joined per micro-batch, so large master tables are
    scanned rather than shuffled. The ``console`` format stores every line as Parquet and also prints
    a preview of each batch. Parts are never compacted, since consumers watching the directory would
    then receive duplicates.
    """

    def __init__(
        self,
        stream: DataFrame,
        masters: MasterData,
        folder: Location,
        file_format: str = "parquet",
        lenient: bool = False,
    ):
        self.stream = stream
        self.masters = masters.snapshot()
        self.progress = str(folder / "_progress")
        self.lenient = lenient
        spec = Layout(
            "lines", dict(stream_enrich(stream, self.masters, lenient).dtypes)
        )
        self.preview = file_format == "console"
        storage_format = "parquet" if self.preview else file_format
        self.table = StoredTable(folder, spec, file_format=storage_format)

    def publish(self, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(self.stream, self._publish_batch, self.progress, interval)

    def _publish_batch(self, batch_df: DataFrame, label: str) -> None:
        enriched_df = stream_enrich(
            batch_df, self.masters.needed_for(batch_df), self.lenient
        )
        self.table.append(enriched_df, label)
        if self.preview:
            published_df = self.table.written_by(label)
            print(
                f"Preview of {published_df.count()} lines published in {self.table.location}:"
            )
            published_df.show(truncate=False)

    def read(self) -> DataFrame:
        """Read all lines published so far."""
        return self.table.read()
