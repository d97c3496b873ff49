"""File-based tables with atomic, idempotent writes.

Spark writes each change to a new directory, called a *part*. A part becomes visible once a numbered
commit marker in ``_commits`` references it, so an interrupted write is never read, and if two
writers race for the same commit number, one fails. Nothing is overwritten or deleted: a rewrite
records which parts it supersedes, so in-flight readers keep their files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.sizing import bounded_tasks, is_tiny
from tillhouse.schemas import Layout
from tillhouse.sources.files import ZSTD_OPTIONS, NO_SUCCESS_MARKER_OPTIONS, Location

# Commit markers are grouped into pages (directories) of this size, and each also lists the earlier
# parts on its page. A reader opens one marker per page; a long-running stream checks only the latest.
MARKERS_PER_PAGE = 500

# Tables that batches look up by id are partitioned into blocks of 2 ** ID_BLOCK_BITS consecutive
# ids. Block numbers wrap around, which bounds the partition count even if ids are sparse.
ID_BLOCK = "id_block"
ID_BLOCK_BITS = 24
ID_BLOCKS = 4_096
# Up to this many partition directories, reading them all is cheaper than pruning them for a batch.
SMALL_PARTITION_COUNT = 32
# A write task sorts all of its rows and opens a file in every partition it has a row for.
MAX_ROWS_PER_WRITER = 2_000_000
MAX_FILES_PER_WRITER = 32

_SCHEMA_FOLDER = "part=schema"

# Options needed for strings to round-trip through CSV unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Commit = Callable[[], None]


def new_label(prefix: str) -> str:
    """Generate a unique label, which serves as a write's idempotency key."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def id_block_partition(id_column: str, bits: int = ID_BLOCK_BITS) -> dict[str, str]:
    """Return the leading partition column and expression required by `StoredTable.read_near`."""
    return {ID_BLOCK: f"int(pmod(shiftright({id_column}, {bits}), {ID_BLOCKS}))"}


class Part(NamedTuple):
    """A committed write. It supersedes any earlier parts numbered ``first`` or higher."""

    number: int
    first: int
    label: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> Part:
        number, first, label, attempt = name.split(".")
        return cls(int(number), int(first), label, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:09d}.{self.first:09d}.{self.label}.{self.attempt}"


class StoredTable:
    """A table in ``root/<spec.name>`` that supports a single writer and concurrent readers.

    ``partitions`` maps partition columns to the SQL expressions that compute them. Each file is
    sorted by key, so key lookups can skip most of its data pages.
    """

    def __init__(
        self,
        root: Location,
        spec: Layout,
        partitions: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = root.spark
        self.location = root / spec.name
        self.layout = spec
        self.partitions = dict(partitions or {})
        self.file_format = file_format
        self._options = {"csv": _CSV_OPTIONS, "parquet": ZSTD_OPTIONS}.get(
            file_format, {}
        )
        self._history: list[Part] = []
        self._blocks: dict[Part, list[str]] = {}

    def _marker_page(self, version: int) -> Location:
        return self.location / "_commits" / str(version // MARKERS_PER_PAGE)

    def history(self) -> list[Part]:
        """Return all committed parts, oldest first."""
        history = self._history
        while ((page := self._marker_page(len(history))) / str(len(history))).exists():
            latest_version = max(int(name) for name in page.names() if name.isdigit())
            page_parts = list(
                map(Part.named, (page / str(latest_version)).read_text().split())
            )
            history = self._history = history[: page_parts[0].number] + page_parts
        if not history and any(name.count(".") == 3 for name in page.names()):
            raise RuntimeError(
                f"{self.location} has the markers of version 0.1; load it anew"
            )
        return history

    def has_written(self, label: str) -> bool:
        return any(part.label == label for part in self.history())

    def parts(self, before: str | None = None) -> list[Part]:
        """Return the active parts, either now or as of just before the write labelled ``before``."""
        active_parts: list[Part] = []
        for part in self.history():
            if part.label == before:
                break
            while active_parts and active_parts[-1].number >= part.first:
                active_parts.pop()
            active_parts.append(part)
        return active_parts

    def folder(self, part: Part) -> Location:
        return self.location / f"part={part.name}"

    def read(self, before: str | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame."""
        return self.read_parts(self.parts(before))

    def read_near(self, batch_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read the id blocks that ``batch_df`` falls in. Files in pruned blocks are never listed."""
        parts = self.parts(before)
        self._blocks = {
            part: self._blocks.get(part) or self.folder(part).names() for part in parts
        }
        block_dirs = [
            (part, name) for part in parts for name in self._blocks[part] if "=" in name
        ]
        if len(block_dirs) > SMALL_PARTITION_COUNT:
            blocks = batch_df.selectExpr(self.partitions[ID_BLOCK]).distinct().collect()
            required_names = {f"{ID_BLOCK}={block}" for (block,) in blocks}
            block_dirs = [
                (part, name) for part, name in block_dirs if name in required_names
            ]
        return self._read_folders(
            [self.folder(part) / name for part, name in block_dirs]
        )

    def written_by(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self.read_parts([part for part in self.history() if part.label == label])

    def added_after(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``, skipping rewrites to avoid double counting."""
        return self.read_parts(
            [p for p in self.history() if version < p.number == p.first]
        )

    def was_rewritten_after(self, version: int) -> bool:
        """Return whether `added_after` would read parts that a rewrite has superseded."""
        return any(part.first < part.number > version + 1 for part in self.parts())

    def version(self) -> int:
        """Return the latest part number, or -1 if the table has no commits."""
        return max((part.number for part in self.history()), default=-1)

    def read_parts(self, parts: list[Part]) -> DataFrame:
        return self._read_folders([self.folder(part) for part in parts])

    def _read_folders(self, folders: list[Location]) -> DataFrame:
        storage_spec = Layout(
            self.layout.name, self.layout.types | dict.fromkeys(self.partitions, "int")
        )
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in storage_spec.types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0").drop(
                ID_BLOCK
            )
        reader = self.spark.read.schema(storage_spec.ddl).option(
            "basePath", str(self.location)
        )
        df = reader.load(list(map(str, folders)), self.file_format, **self._options)
        return df.drop("part", ID_BLOCK)

    def declare(self) -> None:
        """Write a schema-only file so that SQL can query the table even when it is empty."""
        schema_dir = self.location / "/".join(
            [_SCHEMA_FOLDER, *(f"{n}=0" for n in self.partitions)]
        )
        self._marker_page(0).make_folder()
        if not any(name.startswith("part-") for name in schema_dir.names()):
            empty_df = self.read_parts([]).select(self.layout.columns)
            empty_df.write.save(str(schema_dir), self.file_format, "append")

    def live_sql(self) -> str:
        """Return a query that re-reads the commit markers on every run. Requires `declare`."""
        path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location.qualified()).replace(
            "`", "``"
        )
        return f"""
            WITH committed AS (
                SELECT DISTINCT value AS name, split_part(value, '.', 1) AS number,
                    split_part(value, '.', 2) AS first
                FROM text.`{path}/_commits/*`),
            followed AS (
                SELECT *, min(first) OVER (ORDER BY number DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaced_from
                FROM committed),
            current AS (SELECT name FROM followed WHERE (number >= replaced_from) IS NOT true)
            SELECT {", ".join(self.layout.columns)} FROM {self.file_format}.`{path}`
            WHERE array_contains((SELECT collect_list(name) FROM current), part)"""

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless a write with this label has already been committed."""
        self.stage(rows, label)()

    def stage(self, rows: DataFrame, label: str) -> Commit:
        """Write the data files for an `append` and return a function that commits them."""
        history = self.history()
        if any(part.label == label for part in history):
            return lambda: None
        with ExitStack() as stack:
            if self.partitions and not is_tiny(rows):
                # Smaller input splits cut the load per write task for free; shuffle only as a last resort.
                stack.enter_context(bounded_tasks(rows))
                rows = self._fit_for_writers(self.with_partitions(rows))
            return partial(
                self._commit, self._write(rows, label, history, replaced=[]), history
            )

    def _fit_for_writers(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows if a write task would otherwise sort too many rows or open too many files.

        A few outlier rows are enough to open many files, so when only the file limit is exceeded,
        rows in the large partitions are not shuffled.
        """
        assignments = rows.selectExpr("spark_partition_id() AS task", *self.partitions)
        by_task = assignments.groupBy(assignments.columns).count().groupBy("task")
        task_stats = by_task.agg(expr("sum(count) AS held"), expr("count(*) AS files"))
        total_rows, max_rows, max_files = task_stats.selectExpr(
            "sum(held)", "coalesce(max(held), 0)", "coalesce(max(files), 0)"
        ).first()
        if max_rows > MAX_ROWS_PER_WRITER:
            return rows.hint("rebalance", *self.partitions)
        if max_files <= MAX_FILES_PER_WRITER:
            return rows
        partition_sizes = rows.groupBy(*self.partitions).count()
        skip_shuffle = lit(False)
        for partition in partition_sizes.filter(
            f"count * {MAX_FILES_PER_WRITER} > {total_rows}"
        ).collect():
            skip_shuffle |= reduce(
                and_,
                (col(name).eqNullSafe(partition[name]) for name in self.partitions),
            )
        return rows.filter(skip_shuffle).union(
            rows.filter(~skip_shuffle).hint("rebalance", *self.partitions)
        )

    def replace(
        self,
        rows: DataFrame,
        label: str,
        parts: list[Part] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the newest ``parts`` (all by default) with ``rows``. Idempotent per label.

        ``check`` validates the written rows before the commit and can raise to abort it.
        """
        history = self.history()
        if any(part.label == label for part in history):
            return
        parts = self.parts() if parts is None else parts
        if parts[-1:] != history[-1:]:
            raise RuntimeError(f"{self.location} changed since its parts were listed")
        part = self._write(rows, label, history, parts)
        if check:
            check(self.read_parts([part]))
        self._commit(part, history)

    def with_partitions(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows``, followed by its partition columns."""
        partition_exprs = (
            name if name in rows.columns else f"{expression} AS {name}"
            for name, expression in self.partitions.items()
        )
        return rows.selectExpr(*self.layout.columns, *partition_exprs)

    def _write(
        self, rows: DataFrame, label: str, history: list[Part], replaced: list[Part]
    ) -> Part:
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        version = history[-1].number + 1 if history else 0
        part = Part(
            version,
            replaced[0].first if replaced else version,
            label,
            uuid.uuid4().hex[:8],
        )
        rows = self.with_partitions(rows)
        if self.layout.key:
            rows = rows.sortWithinPartitions(*self.partitions, *self.layout.key)
        rows.write.options(**self._options, **NO_SUCCESS_MARKER_OPTIONS).save(
            str(self.folder(part)),
            self.file_format,
            partitionBy=list(self.partitions) or None,
        )
        return part

    def _commit(self, part: Part, history: list[Part]) -> None:
        page_parts = [*history[part.number - part.number % MARKERS_PER_PAGE :], part]
        marker = self._marker_page(part.number) / str(part.number)
        try:
            marker.create_once("\n".join(p.name for p in page_parts))
        except FileExistsError:
            raise RuntimeError(f"another writer changed {self.location}") from None

    def unused_folders(self) -> list[str]:
        """List the directories of superseded parts and orphaned writes, for a retention job."""
        parts = self.parts()
        dir_names = (
            name for name in self.location.names() if re.match(r"part=\d", name)
        )
        stored_parts = (Part.named(name.removeprefix("part=")) for name in dir_names)
        # Skip parts beyond the latest commit, since their write may still be in progress.
        candidates = (
            part for part in stored_parts if parts and part.number <= parts[-1].number
        )
        return [str(self.folder(part)) for part in candidates if part not in parts]
