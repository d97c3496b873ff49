from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from tests.tables import collect_sorted_rows
from tillhouse.schemas import Layout
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import StoredTable
from tillhouse.warehouse.publish import publish, list_archived_folders

IDS_LAYOUT = Layout("ids", {"id": "bigint"}, key=("id",))


@pytest.fixture
def table(folder):
    return StoredTable(folder, IDS_LAYOUT)


def create_range_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1)


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df)]


def test_append_is_idempotent_per_label(spark, table):
    assert ids(table.read()) == []
    table.append(create_range_df(spark, 0, 2), "a")
    table.append(create_range_df(spark, 2, 3), "b")
    table.append(create_range_df(spark, 5, 9), "a")
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.read(before="b")) == [0, 1]
    assert ids(table.written_by("b")) == [2]


def test_commit_history_spans_multiple_pages(spark, folder, table, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.table.MARKERS_PER_PAGE", 2)
    for n in range(5):
        table.append(create_range_df(spark, n, n + 1), f"batch-{n}")
    table.append(create_range_df(spark, 0, 9), "batch-0")
    assert (
        ids(table.read())
        == ids(StoredTable(folder, IDS_LAYOUT).read())
        == [0, 1, 2, 3, 4]
    )


def test_failed_and_uncommitted_writes_are_never_read(spark, table):
    table.append(create_range_df(spark, 0, 1), "a")
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "b")
    table.stage(create_range_df(spark, 7, 9), "b")
    assert ids(table.read()) == [0]
    table.append(create_range_df(spark, 1, 2), "b")
    assert ids(table.read()) == [0, 1]


def test_only_one_concurrent_commit_succeeds_and_table_stays_readable(spark, folder):
    commits = [
        StoredTable(folder, IDS_LAYOUT).stage(create_range_df(spark, n, n + 1), f"w{n}")
        for n in range(4)
    ]
    barrier = Barrier(len(commits))

    def wait_and_commit(commit) -> None:
        barrier.wait()
        commit()

    with ThreadPoolExecutor(len(commits)) as pool:
        futures = [pool.submit(wait_and_commit, commit) for commit in commits]
    committed_ids = [n for n, future in enumerate(futures) if not future.exception()]
    table = StoredTable(folder, IDS_LAYOUT)
    assert len(committed_ids) == 1 and ids(table.read()) == committed_ids
    assert len(table.unused_folders()) == 3


def test_staged_write_is_not_listed_as_unused(spark, table):
    table.append(create_range_df(spark, 0, 1), "a")
    table.stage(create_range_df(spark, 1, 2), "b")
    assert table.unused_folders() == []


def test_publish_replaces_previous_version_for_plain_parquet_readers(spark, folder):
    publish(create_range_df(spark, 0, 3), folder, "report")
    assert ids(publish(create_range_df(spark, 7, 8), folder, "report")) == [7]
    assert ids(spark.read.parquet(str(folder / "report"))) == [7]
    assert ids(spark.read.parquet(str(folder), recursiveFileLookup=True)) == [7]
    assert ids(spark.read.parquet(*list_archived_folders(folder))) == [0, 1, 2]


def test_publish_does_not_overwrite_unmanaged_folder(spark, folder):
    create_range_df(spark, 0, 1).write.parquet(str(folder / "report"))
    with pytest.raises(FileExistsError):
        publish(create_range_df(spark, 7, 8), folder, "report")
    assert ids(spark.read.parquet(str(folder / "report"))) == [0]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = materialize(create_range_df(spark, 0, 1))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert get_first_input_file(inner_df).exists()
    assert (
        get_first_input_file(outer_df).exists()
        and not get_first_input_file(inner_df).exists()
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    df = materialize(create_range_df(spark, 0, 1))
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    assert urlparse(df.inputFiles()[0]).path.startswith(urlparse(checkpoint_dir).path)


@pytest.mark.parametrize(
    ("folders", "most_rows", "files"), [(2, 100, 8), (2, 99, 2), (40, 100, 40)]
)
def test_append_shuffles_only_if_a_writer_would_be_overloaded(
    spark, folder, monkeypatch, folders, most_rows, files
):
    monkeypatch.setattr("tillhouse.operators.sizing._SLIGHT_BYTES", 0)
    monkeypatch.setattr("tillhouse.sources.table.MAX_ROWS_PER_WRITER", most_rows)
    table = StoredTable(folder, IDS_LAYOUT, {"rest": f"int(id % {folders})"})
    table.append(spark.range(400, numPartitions=4), "a")
    assert len(table.read().inputFiles()) == files
    assert ids(table.read()) == list(range(400))
