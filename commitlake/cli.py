"""Run the jobs and queries of a repository-activity warehouse."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from commitlake.analytics.views import register_sql
from commitlake.audit import constraints
from commitlake.catalog import QUERIES
from commitlake.ingest.paging import MAX_COMMITS
from commitlake.plans import changes, compaction, derived, maintenance, publishing, sync
from commitlake.schema import COMMIT_FEED, DELETE_REQUESTS, Responses
from commitlake.session import build_session
from commitlake.sources.landing import BATCH_BYTES, read_landing
from commitlake.sources.tables import open_tables
from commitlake.sources.warehouse import Warehouse, register_tables
from commitlake.streaming.commits import stream_commits
from commitlake.streaming.sync import stream_sync, sync_waiting_runs


def _bootstrap(args: Namespace) -> None:
    """Initialize the warehouse from all landed history, overwriting any existing data."""
    print(
        f"{sync.bootstrap_warehouse(_open_warehouse(args), _read_landed_responses(args)).count()} commits loaded"
    )


def _import(args: Namespace) -> None:
    """Initialize the warehouse from existing Parquet tables."""
    warehouse = _open_warehouse(args)
    maintenance.overwrite_tables(warehouse, open_tables(warehouse.spark, args.tables))
    derived.backfill_contributor_summary(warehouse)


def _sync(args: Namespace) -> None:
    """Merge the landed responses as one batch, then optionally export the changes and publish the reports."""
    warehouse = _open_warehouse(args)
    previous_snapshot = warehouse.current()
    print(
        f"{sync.sync_warehouse(warehouse, _read_landed_responses(args), args.max_commits).count()} commits inserted"
    )
    if args.changes:
        changes.export_changes(previous_snapshot, warehouse.current(), args.changes)
    if args.publish:
        publishing.publish(warehouse.current(), args.publish)


def _stream_sync(args: Namespace) -> None:
    """Merge each run as soon as all its responses have landed."""
    responses = _read_landed_responses(
        args, streaming=True, batch_bytes=args.batch_bytes
    )
    _run_stream(
        stream_sync(
            responses, _open_warehouse(args), args.checkpoint, args.max_commits
        ),
        args,
    )


def _sync_waiting(args: Namespace) -> None:
    """Merge incomplete runs buffered by stream-sync that started before the cutoff."""
    sync_waiting_runs(_open_warehouse(args), args.before, args.max_commits)


def _stream_commits(args: Namespace) -> None:
    """Insert flat commit rows as their Parquet files arrive."""
    warehouse = _open_warehouse(args)
    reader = warehouse.spark.readStream.schema(COMMIT_FEED.ddl).option(
        "maxBytesPerTrigger", args.batch_bytes
    )
    _run_stream(
        stream_commits(reader.parquet(args.feed), warehouse, args.checkpoint), args
    )


def _delete(args: Namespace) -> None:
    """Delete the repositories and contributors listed in a table of delete requests."""
    warehouse = _open_warehouse(args)
    requests = warehouse.spark.read.schema(DELETE_REQUESTS.ddl).parquet(args.requests)
    maintenance.delete_repositories(warehouse, requests)
    maintenance.delete_contributors(warehouse, requests).groupBy(
        "outcome"
    ).count().show()


def _compact(args: Namespace) -> None:
    """Compact the small files written by previous loads."""
    warehouse = _open_warehouse(args)
    print(
        f"{compaction.compact_commits(warehouse, args.target_bytes)} files of commits merged"
    )
    compaction.compact_logs(warehouse)


def _check(args: Namespace) -> int:
    """Check required columns, lengths, keys and references. Exit with status 1 on any constraint violation."""
    tables = open_tables(build_session(), args.folder).stored()
    checks = (
        constraints.check_columns,
        constraints.check_keys,
        constraints.check_references,
    )
    violations = {check.__name__: check(tables).count() for check in checks}
    print(json.dumps(violations))
    return int(any(violations.values()))


def _publish(args: Namespace) -> None:
    """Write the dashboard's datasets and the two feeds as JSON Lines, each to <report>/<name>."""
    published = publishing.publish(
        open_tables(build_session(), args.folder), args.report
    )
    print(*(f"{args.report}/{name}" for name in published), sep="\n")


def _sql(args: Namespace) -> None:
    """Run a SQL statement over the tables, the five views and the three reports."""
    spark = build_session()
    register_tables(open_tables(spark, args.folder))
    register_sql(spark)
    _write_or_show(spark.sql(args.statement), args)


def _query(args: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(
        QUERIES[args.name](build_session(), args.folder, **dict(args.parameters)), args
    )


def _list(args: Namespace) -> None:
    """List the built-in queries."""
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(query).splitlines()[0]}"
            for name, query in QUERIES.items()
        )
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.folder)


def _read_landed_responses(args: Namespace, **options) -> Responses:
    return read_landing(
        build_session(), args.landing or f"{args.folder}/landing", **options
    )


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _commit_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


_ARGUMENTS = {
    "folder": {
        "help": "the warehouse; commands that only read also take a folder of <table>.parquet"
    },
    "statement": {},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that the command list prints",
    },
    "parameters": {
        "nargs": "*",
        "type": _parameter,
        "metavar": "parameter=value",
        "help": "JSON or plain text",
    },
    "--landing": {"help": "the landing folder (default: <folder>/landing)"},
    "--tables": {"required": True, "help": "a folder of <table>.parquet"},
    "--feed": {"required": True, "help": "the folder in which the feed's files arrive"},
    "--requests": {"required": True, "help": "a Parquet table of delete requests"},
    "--report": {"required": True, "help": "the report folder"},
    "--publish": {"help": "afterwards, publish the reports to this folder"},
    "--changes": {
        "help": "afterwards, write each table's inserted and overwritten rows to this folder"
    },
    "--target-bytes": {
        "type": int,
        "default": compaction.TARGET_BYTES,
        "help": "the size of a merged file",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input per batch and source",
    },
    "--before": {
        "required": True,
        "help": "merge the runs that began before this ISO 8601 time",
    },
    "--checkpoint": {"required": True, "help": "the stream's checkpoint folder"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop once caught up)"
    },
    "--max-commits": {
        "type": _commit_limit,
        "default": MAX_COMMITS,
        "help": "commit records per run, or 'all'",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first ones"
    },
}

_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], list[str]]] = {
    "bootstrap": (_bootstrap, ["folder", "--landing"]),
    "import": (_import, ["folder", "--tables"]),
    "sync": (_sync, ["folder", "--landing", "--max-commits", "--publish", "--changes"]),
    "stream-sync": (
        _stream_sync,
        [
            "folder",
            "--checkpoint",
            "--landing",
            "--max-commits",
            "--every",
            "--batch-bytes",
        ],
    ),
    "sync-waiting": (_sync_waiting, ["folder", "--before", "--max-commits"]),
    "stream-commits": (
        _stream_commits,
        ["folder", "--checkpoint", "--feed", "--every", "--batch-bytes"],
    ),
    "delete": (_delete, ["folder", "--requests"]),
    "compact": (_compact, ["folder", "--target-bytes"]),
    "check": (_check, ["folder"]),
    "publish": (_publish, ["folder", "--report"]),
    "sql": (_sql, ["folder", "statement", "--output"]),
    "query": (_query, ["folder", "name", "parameters", "--output"]),
    "list": (_list, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="commitlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("commitlake").setLevel(logging.INFO)
    return args.run(args) or 0
