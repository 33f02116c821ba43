"""Keep CSV masters current from incoming uploads, and report on the store, the queue and the logs."""

from __future__ import annotations

import argparse
import inspect
import socket
import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedfold import status
from feedfold.feeds import FEED_SCHEMA, FeedRegistry
from feedfold.plans.file_merge import merge_file
from feedfold.plans.rebuild import MasterRebuild
from feedfold.plans.service import MergeService
from feedfold.queries import (
    Query,
    accounts,
    contacts,
    logs,
    notifications,
    objects,
    service,
)
from feedfold.session import build_session
from feedfold.sinks.ledger import Ledger
from feedfold.sources.tables import SCHEMAS
from feedfold.streaming.job import read_inbox
from feedfold.streaming.worker import Worker

QUERY_MODULES = (service, accounts, contacts, notifications, objects, logs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    return options.run(spark or build_session(), options)


def get_named_queries() -> dict[str, Query]:
    """Return the built-in queries, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    registry_parser = argparse.ArgumentParser(add_help=False)
    registry_parser.add_argument(
        "--feeds",
        help="the registry, as Parquet or as a .json array; without it all feeds are default",
    )
    registry_parser.add_argument(
        "--output", required=True, help="where masters, results and progress are kept"
    )
    store_parser = argparse.ArgumentParser(add_help=False, parents=[registry_parser])
    store_group = store_parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--store-folder", help="a folder with one subfolder of files per bucket"
    )
    store_group.add_argument("--store-table", help="a Parquet table of stored objects")

    parser = argparse.ArgumentParser(prog="feedfold", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    serve = commands.add_parser(
        "serve",
        parents=[store_parser],
        help="merge the uploads that notifications announce",
    )
    serve.add_argument(
        "--notifications",
        required=True,
        help="a Parquet table, or with --every a folder that files arrive in",
    )
    serve.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look for new notifications this often",
    )
    serve.add_argument(
        "--idle-minutes",
        type=float,
        default=15,
        help="with --every: write a stop event and exit after this long without a notification; 0 for never",
    )
    serve.add_argument(
        "--instance-id",
        default=socket.gethostname(),
        help="the machine that the stop event names",
    )
    serve.set_defaults(run=_serve)

    merge = commands.add_parser(
        "merge-file",
        parents=[registry_parser],
        help="merge one upload of any size into its master",
    )
    merge.add_argument("bucket", help="the folder that holds the upload and its master")
    merge.add_argument(
        "key", help="the upload's key in the bucket, such as user/orders_1.csv"
    )
    merge.set_defaults(run=_merge_file)
    for command in (serve, merge):
        command.add_argument(
            "--infer-types",
            action="store_true",
            help="respell values in their column's type",
        )

    rebuild = commands.add_parser(
        "rebuild", parents=[store_parser], help="make all masters anew from the uploads"
    )
    rebuild.set_defaults(run=_rebuild)

    locate = commands.add_parser(
        "locate", help="print the folder that holds a master's current CSV parts"
    )
    locate.add_argument("--output", required=True, help="where the masters are kept")
    locate.add_argument("bucket_name")
    locate.add_argument("master_key")
    locate.set_defaults(run=_locate)

    commands.add_parser("list", help="name the ready-made jobs")

    query = commands.add_parser(
        "query", help="run a ready-made job over a folder of tables"
    )
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query.set_defaults(run=_query)
    return parser


def _serve(spark: SparkSession, options: argparse.Namespace) -> int:
    registry = _registry(spark, options)
    store = _store(spark, options)
    merge_service = MergeService(
        spark, registry, store, options.output, options.infer_types
    )
    if options.every:
        stream = read_inbox(spark, options.notifications, SCHEMAS["notifications"])
        worker = Worker(
            merge_service,
            options.instance_id,
            timedelta(minutes=options.idle_minutes) or None,
        )
        worker.serve(stream, timedelta(seconds=options.every))
    else:
        merge_service.process(
            spark.read.schema(SCHEMAS["notifications"]).parquet(options.notifications)
        )
    merge_service.results().groupBy("status").count().orderBy("status").show(
        truncate=False
    )
    return 0


def _locate(spark: SparkSession, options: argparse.Namespace) -> int:
    folder = Ledger(spark, options.output).masters.locate(
        options.bucket_name, options.master_key
    )
    print(
        folder or f"{options.master_key} has not been published",
        file=sys.stdout if folder else sys.stderr,
    )
    return 0 if folder else 1


def _merge_file(spark: SparkSession, options: argparse.Namespace) -> int:
    feed = _registry(spark, options).feed_for(options.key)
    if feed is None:
        print(f"{status.SKIPPED}: {options.key} has no feed", file=sys.stderr)
        return 1
    result = merge_file(
        spark, options.bucket, options.key, feed, options.output, options.infer_types
    )
    if result.status != status.SUCCESS:
        print(f"{result.status}: {result.reason}", file=sys.stderr)
        return 1
    print(
        *(f"{name}: {value}" for name, value in result.statistics.items()),
        result.status,
        sep="\n",
    )
    return 0


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    rebuild = MasterRebuild(
        spark, _registry(spark, options), _store(spark, options), options.output
    )
    rebuild.run()
    print(
        f"{rebuild.masters.catalog().count()} masters published, {rebuild.left_out().count()} uploads left out"
    )
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = get_named_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0


def _registry(spark: SparkSession, options: argparse.Namespace) -> FeedRegistry:
    if not options.feeds:
        return FeedRegistry()
    reader = spark.read.schema(FEED_SCHEMA)
    if options.feeds.endswith(".json"):
        return FeedRegistry.from_table(
            reader.json(options.feeds, multiLine=True, mode="FAILFAST")
        )
    return FeedRegistry.from_table(reader.parquet(options.feeds))


def _store(spark: SparkSession, options: argparse.Namespace) -> DataFrame | str:
    return options.store_folder or spark.read.schema(SCHEMAS["stored_objects"]).parquet(
        options.store_table
    )
