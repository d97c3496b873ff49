"""Command-line interface. Run ``python -m tillhouse --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    customers,
    estimates,
    inputs,
    loads,
    products,
    reports,
    streams,
)
from tillhouse.schemas import REJECTS, STAR_TABLES
from tillhouse.session import build_session
from tillhouse.sources import csv_files, jdbc
from tillhouse.sources.files import Location
from tillhouse.streaming import feeds
from tillhouse.streaming.load import load_csv_files
from tillhouse.streaming.summary import refresh_store_quarterly_sales
from tillhouse.warehouse.catalog import register_views
from tillhouse.warehouse.compaction import compact, unsettled_parts
from tillhouse.warehouse.load import StarLoader
from tillhouse.warehouse.publish import list_archived_folders
from tillhouse.warehouse.replay import replay_rejects
from tillhouse.warehouse.store import Warehouse, open_existing_warehouse, open_star

JOB_MODULES = (inputs, loads, streams, reports, products, customers, estimates)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `tillhouse.plans` functions that take ``(spark, path)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "path"]
    }


def _get_database(args: argparse.Namespace) -> jdbc.Database | None:
    properties = json.loads(Path(args.login).read_text()) if args.login else {}
    return (
        jdbc.Database(args.database, properties, args.connections)
        if args.database
        else None
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    input_paths = (args.products, args.customers, args.transactions)
    refresh = (
        partial(refresh_store_quarterly_sales, warehouse)
        if args.quarterly_summary
        else None
    )
    database = _get_database(args)

    def get_row_counts() -> dict[str, int]:
        star = jdbc.read_star(spark, database) if database else warehouse.star()
        counts = {layout.name: star[layout].count() for layout in STAR_TABLES}
        return counts | {REJECTS.name: warehouse[REJECTS].read().count()}

    if database:
        jdbc.create_tables(spark, database)
    initial_counts = get_row_counts()
    query = load_csv_files(
        warehouse, *input_paths, args.interval, args.max_files, refresh, database
    )
    query.awaitTermination()
    for name, row_count in get_row_counts().items():
        print(f"{name}: {row_count - initial_counts[name]} rows added")


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    open_existing_warehouse(spark, args.warehouse).inventory().show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = csv_files.stream_transactions(spark, args.transactions, args.max_files)
    masters = csv_files.read_masters(spark, args.products, args.customers)
    folder = Location(spark, args.output)
    feed = feeds.PublishedFeed(stream, masters, folder, args.format, args.lenient)
    feed.publish(args.interval).awaitTermination()
    for part in feed.table.parts():
        print(feed.table.folder(part))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse[REJECTS].location.require("quarantine")
    masters = csv_files.read_masters(spark, args.products, args.customers)
    loader = StarLoader(warehouse, masters, database=_get_database(args))
    replay_rejects(loader, args.reasons).groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = open_existing_warehouse(spark, args.warehouse)
    for layout in (*STAR_TABLES, REJECTS):
        compact(
            warehouse[layout], None if args.all else unsettled_parts(warehouse[layout])
        )
        for folder in warehouse[layout].unused_folders():
            print(folder)


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in list_archived_folders(Location(spark, args.folder)):
        print(folder)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    years = (args.top_products_year, args.growth_year)
    for row in reports.report_suite_publish(
        spark, args.warehouse, args.output, *years
    ).collect():
        folder = Location(spark, args.output) / row.report
        print(row.report, row.row_count, row.control_total, folder, sep="\t")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(open_star(spark, args.warehouse))
    _output_result(spark.sql(args.statement), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        find_jobs()[args.job](spark, args.path, **dict(args.parameters)), args
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    input_args = ("products", "customers", "transactions")
    load_parser = add_command(
        "load", _load, "load CSV files into a warehouse", *input_args, "warehouse"
    )
    exclusive_group = load_parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--quarterly-summary", action="store_true", help="refresh it every batch"
    )
    publish_parser = add_command(
        "publish",
        _publish,
        "turn CSV files into an enriched feed",
        *input_args,
        "output",
    )
    publish_parser.add_argument(
        "--format", default="parquet", help="also json, csv, orc or console"
    )
    publish_parser.add_argument(
        "--lenient", action="store_true", help="keep every well-formed line"
    )
    for subparser in (load_parser, publish_parser):
        subparser.add_argument(
            "--interval", help='keep running, with a batch every "10 seconds"'
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )

    replay_args = ("warehouse", "products", "customers")
    replay_parser = add_command(
        "replay", _replay, "retry quarantined lines against newer masters", *replay_args
    )
    replay_parser.add_argument("--reasons", nargs="+", default=["unknown_product"])
    for subparser, group in (
        (load_parser, exclusive_group),
        (replay_parser, replay_parser),
    ):
        group.add_argument(
            "--database", metavar="URL", help="the JDBC address of the star"
        )
        subparser.add_argument(
            "--login", metavar="FILE", help="JSON with its JDBC properties"
        )
        subparser.add_argument(
            "--connections", type=int, default=jdbc.DEFAULT_CONNECTIONS
        )

    add_command(
        "inventory", _inventory, "count the rows and keys of every table", "warehouse"
    )
    compact_parser = add_command(
        "compact", _compact, "merge small files and list unused folders", "warehouse"
    )
    compact_parser.add_argument(
        "--all", action="store_true", help="rewrite the settled history too"
    )
    add_command(
        "retired",
        _retired,
        "list the output that reruns and resets have replaced",
        "folder",
    )

    reports_parser = add_command(
        "reports", _reports, "publish the ten standard reports", "warehouse", "output"
    )
    reports_parser.add_argument("--top-products-year", type=int, default=2024)
    reports_parser.add_argument("--growth-year", type=int, default=2017)

    jobs = find_jobs()
    run_parser = add_command("run", _run, "run one job and show or save its result")
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "path", help="a data folder, or for jobs on the star alone a warehouse"
    )
    run_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="NAME=VALUE"
    )
    sql_parser = add_command(
        "sql", _sql, "query the tables of a warehouse in Spark SQL", "warehouse"
    )
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write all rows to a new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.action(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0
