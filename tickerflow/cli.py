"""Stock price and trading activity jobs on Apache Spark."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerflow import schemas
from tickerflow.jobs.backfill import Backfill
from tickerflow.jobs.bar_archive import BarArchive
from tickerflow.jobs.compaction import compact_by_day
from tickerflow.jobs.results_log import log_check_results
from tickerflow.jobs.warehouse import (
    Warehouse,
    report_from_requests,
    report_from_topics,
    report_from_catalog,
)
from tickerflow.operators.messages import CHECKS, TRADES, decode_messages
from tickerflow.operators.prices import compute_latest_fetch_stats
from tickerflow.plans import Query, discover_queries
from tickerflow.session import build_session
from tickerflow.sources.catalog import REFRESH_SECONDS, Catalog
from tickerflow.sources.folders import read_parquet, stream_parquet
from tickerflow.sources.stored import AppendTable
from tickerflow.sources.topics import open_topics
from tickerflow.streaming.base import BATCH_INTERVAL, StreamJob, await_queries
from tickerflow.streaming.bursts import TradeBursts
from tickerflow.streaming.ingestion import Ingestion
from tickerflow.streaming.links import CheckToTrade
from tickerflow.streaming.ordered import (
    MAX_OUT_OF_ORDER_DELAY,
    PositionFlips,
    ResentMessages,
)
from tickerflow.streaming.publishing import EventPublisher, Serving
from tickerflow.streaming.quotes import QuoteLoader, QuoteUpsert, TradePricing
from tickerflow.streaming.totals import CheckWindows, TopPurchases, TradeTrends

Arguments = argparse.Namespace

FEEDS = {"calls": CHECKS, "trades": TRADES}
MONITORS = {
    "trade-trends": TradeTrends,
    "top-purchases": TopPurchases,
    "check-windows": CheckWindows,
}
MONITORS_IN_BROKER_ORDER = {
    "trade-bursts": TradeBursts,
    "position-flips": PositionFlips,
    "check-to-trade": CheckToTrade,
    "resent-messages": ResentMessages,
}

# Maps each stored result type to a factory that opens its directory for reading. Reads need no checkpoint.
STORED_RESULTS = {
    **{
        name: partial(job_cls, checkpoint=os.devnull)
        for name, job_cls in (MONITORS | MONITORS_IN_BROKER_ORDER).items()
    },
    "quotes": partial(QuoteUpsert, checkpoint=os.devnull),
    "bars": BarArchive,
    "priced-trades": partial(AppendTable, schema=TradePricing.SCHEMA),
    "served-requests": partial(AppendTable, schema=Serving.SCHEMA),
}

# Maps each query parameter type to the parser for its command-line value.
ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: lambda text: _parse_timestamp(text),
    Sequence[datetime]: lambda text: [
        _parse_timestamp(item) for item in text.split(",")
    ],
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}

# Shared option definitions; each command lists the options it accepts.
OPTIONS = {
    "feed": {"choices": FEEDS, "help": "which events"},
    "monitor": {"choices": MONITORS | MONITORS_IN_BROKER_ORDER},
    "result": {
        "choices": STORED_RESULTS,
        "help": "a monitor, or what another command keeps",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "a query shown by the list command",
    },
    "topic": {"help": "the topic's name"},
    "--source": {
        "required": True,
        "help": "the topics: kafka://host:port, or a Parquet log",
    },
    "--topics": {
        "required": True,
        "help": "where to publish: kafka://host:port, or a Parquet log",
    },
    "--requests": {"required": True, "help": "the request log, in Parquet"},
    "--payloads": {
        "required": True,
        "help": "the quote service's landed answers, in Parquet",
    },
    "--quotes": {"help": "the table that upsert-quotes keeps"},
    "--calls": {"required": True, "help": "the folder of stored checks"},
    "--trades": {"required": True, "help": "the folder of stored trades"},
    "--input": {"required": True, "help": "the Parquet folder to read"},
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--output": {"required": True, "help": "the folder of the table to write"},
    "--checkpoint": {"required": True, "help": "the stream's own checkpoint folder"},
    "--root": {
        "required": True,
        "help": "the folder for tables, checkpoints and quarantines",
    },
    "--table": {"required": True, "help": "the name of the result in the catalog"},
    "--refused": {"required": True, "help": "the folder for refused requests"},
    "--quarantine": {
        "help": "the folder for unreadable messages (default: OUTPUT_quarantine)"
    },
    "--start-with": {"help": "Parquet rows to load first"},
    "--database": {
        "default": "default",
        "help": "the database of the tables (default: %(default)s)",
    },
    "--interval": {
        "default": BATCH_INTERVAL,
        "help": "the time between batches (default: %(default)s)",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop after taking what has arrived so far",
    },
    "--batch-limit": {
        "type": int,
        "help": "the most Kafka messages, or files, in one batch",
    },
    "--max-disorder": {
        "type": ARGUMENT_PARSERS[timedelta],
        "default": MAX_OUT_OF_ORDER_DELAY,
        "metavar": "MINUTES",
        "help": "how far out of broker order a message may come (default: %(default)s)",
    },
    "--recreate": {
        "action": "store_true",
        "help": "drop the definitions first; the files stay",
    },
    "--keep-current": {
        "type": float,
        "nargs": "?",
        "const": REFRESH_SECONDS,
        "metavar": "SECONDS",
        "help": "go on refreshing the tables until stopped (default pause: %(const)s)",
    },
    "--unit-price": {
        "choices": ("ratio", "quoted"),
        "default": "ratio",
        "help": "price per stock: price divided by quantity (default), or the quoted price itself",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter that the list command shows; times are in ISO format and UTC, durations in minutes",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to show (default: %(default)s)",
    },
}
STREAMING_OPTIONS = ("--checkpoint", "--interval", "--drain", "--batch-limit")
# A nested tuple defines a mutually exclusive group: exactly one of its options is required.
PRICE_OPTIONS = ("--quotes", "--payloads")
RESULT_OPTIONS = ("--save", "--rows")

COMMANDS: dict[
    Callable[[SparkSession, Arguments], None], tuple[str | tuple[str, ...], ...]
] = {}

_log = logging.getLogger(__name__)


def command(*options: str | tuple[str, ...]) -> Callable:
    """Register a function as a subcommand that accepts ``options``, using its name and its docstring as help text."""

    def decorator(func: Callable[[SparkSession, Arguments], None]) -> Callable:
        COMMANDS[func] = options
        return func

    return decorator


@command("feed", "--source", "--output", *STREAMING_OPTIONS, "--quarantine")
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream checks or trades from their topic into a Parquet directory."""
    feed = FEEDS[args.feed]
    job = Ingestion(spark, feed, args.output, args.checkpoint, _quarantine(args))
    _run_stream(
        job, open_topics(spark, args.source, args.batch_limit).stream(feed.topic), args
    )


@command("--calls", "--trades", "--database", "--recreate", "--keep-current")
def register(spark: SparkSession, args: Arguments) -> None:
    """Register checks and trades as external tables, list the tables, then print row counts or keep refreshing."""
    catalog = _get_persistent_catalog(spark, args)
    table_names = (CHECKS.table_name, TRADES.table_name)
    for feed, path in ((CHECKS, args.calls), (TRADES, args.trades)):
        if args.recreate:
            catalog.drop(feed.table_name)
        catalog.register(feed.table_name, path, feed.schema)
    print(*catalog.tables(), sep="\n")
    if args.keep_current is None:
        print(
            ", ".join(
                f"{name}: {catalog.table(name).count()} rows" for name in table_names
            )
        )
        return
    for _ in catalog.keep_current(*table_names, seconds=args.keep_current):
        print("refreshed", *table_names, flush=True)


@command("result", "--input", "--table", "--database", *RESULT_OPTIONS)
def register_result(spark: SparkSession, args: Arguments) -> None:
    """Register a view that tracks a stored result's current version, list the tables, and show the result."""
    catalog = _get_persistent_catalog(spark, args)
    catalog.register_view(
        args.table, STORED_RESULTS[args.result](spark, args.input).definition()
    )
    print(*catalog.tables(), sep="\n")
    _save_or_show(catalog.table(args.table), args)


@command("--table", "--database", *RESULT_OPTIONS)
def show(spark: SparkSession, args: Arguments) -> None:
    """Show a registered table or stored result."""
    _save_or_show(Catalog(spark, args.database).table(args.table), args)


@command("--database", "--unit-price", *RESULT_OPTIONS)
def report(spark: SparkSession, args: Arguments) -> None:
    """Run the nine standard reports on the registered tables."""
    _save_or_show(
        report_from_catalog(Catalog(spark, args.database), args.unit_price), args
    )


@command("--source", "--root", "--database", "--batch-limit", *RESULT_OPTIONS)
def topics_to_reports(spark: SparkSession, args: Arguments) -> None:
    """Ingest both topics, register their tables and run the nine standard reports."""
    topics = open_topics(spark, args.source, args.batch_limit)
    _save_or_show(
        report_from_topics(
            topics, Warehouse(spark, args.root), Catalog(spark, args.database)
        ),
        args,
    )


@command("--requests", PRICE_OPTIONS, "--topics", "--refused", *STREAMING_OPTIONS)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Price incoming requests using the latest quotes at each micro-batch, and publish their events."""
    job = EventPublisher(
        spark,
        _quotes(spark, args),
        open_topics(spark, args.topics),
        args.refused,
        args.checkpoint,
    )
    _run_stream(job, _read_request_stream(spark, args), args)


@command(
    "--requests", "--payloads", "--topics", "--refused", "--output", *STREAMING_OPTIONS
)
def serve(spark: SparkSession, args: Arguments) -> None:
    """Serve and publish each request using the quote as of its request time, while streaming in price histories."""
    # No batch limit on payloads: it could cause requests to be processed before their quotes.
    source_df = Serving.arrivals(
        _read_request_stream(spark, args),
        stream_parquet(spark, schemas.PAYLOADS, args.payloads),
    )
    job = Serving(
        spark,
        args.output,
        args.checkpoint,
        open_topics(spark, args.topics),
        args.refused,
    )
    _run_stream(job, source_df, args)


@command(
    "--requests",
    "--payloads",
    "--topics",
    "--root",
    "--database",
    "--batch-limit",
    *RESULT_OPTIONS,
)
def requests_to_report(spark: SparkSession, args: Arguments) -> None:
    """Publish new requests, ingest the trades, register their table and report the top purchases."""
    destinations = (
        open_topics(spark, args.topics),
        Warehouse(spark, args.root),
        Catalog(spark, args.database),
    )
    _save_or_show(
        report_from_requests(
            _read_request_stream(spark, args),
            _read_payloads(spark, args),
            *destinations,
        ),
        args,
    )


@command("monitor", "--source", "--output", *STREAMING_OPTIONS, "--max-disorder")
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming monitor on its source topics."""
    if args.monitor in MONITORS:
        job = MONITORS[args.monitor](spark, args.output, args.checkpoint)
    else:
        job_cls = MONITORS_IN_BROKER_ORDER[args.monitor]
        job = job_cls(
            spark, args.output, args.checkpoint, max_disorder=args.max_disorder
        )
    _run_stream(
        job, open_topics(spark, args.source, args.batch_limit).stream(*job.TOPICS), args
    )


@command("--requests", PRICE_OPTIONS, "--output", *STREAMING_OPTIONS)
def price_trades(spark: SparkSession, args: Arguments) -> None:
    """Price incoming trade requests using the latest quotes at each micro-batch."""
    job = TradePricing(spark, args.output, args.checkpoint, _quotes(spark, args))
    _run_stream(job, _read_request_stream(spark, args), args)


@command("--payloads", "--output", *STREAMING_OPTIONS)
def upsert_quotes(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest quotes into a table as price histories arrive."""
    job = QuoteUpsert(spark, args.output, args.checkpoint)
    _run_stream(
        job,
        stream_parquet(spark, schemas.PAYLOADS, args.payloads, args.batch_limit),
        args,
    )


@command("topic", "--source", *RESULT_OPTIONS)
def replay(spark: SparkSession, args: Arguments) -> None:
    """Show the messages of a topic as text."""
    _save_or_show(
        decode_messages(open_topics(spark, args.source).read(args.topic)), args
    )


@command("feed", "--source", "--output", "--quarantine", "--start-with")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a table from its topic in batch mode, skipping messages that are already loaded."""
    feed = FEEDS[args.feed]
    job = Backfill(spark, args.output, _quarantine(args), feed)
    if args.start_with:
        job.start_with(read_parquet(spark, feed.schema, args.start_with))
    job.load(open_topics(spark, args.source).read(feed.topic))


@command("feed", "--input", "--output", "--table", "--database")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of an event table, partitioned by day, and register it."""
    feed = FEEDS[args.feed]
    events_df = read_parquet(spark, feed.schema, args.input)
    compact_by_day(
        events_df, args.output, Catalog(spark, args.database), args.table, feed
    )


@command("--payloads", "--output", "--start-with")
def merge_bars(spark: SparkSession, args: Arguments) -> None:
    """Merge landed price histories into the stored bar archive."""
    archive = BarArchive(spark, args.output)
    if args.start_with:
        archive.load(read_parquet(spark, schemas.DAILY_BARS, args.start_with))
    archive.merge_payloads(_read_payloads(spark, args))


@command("--requests", "--payloads", "--output", "--database")
def log_results(spark: SparkSession, args: Arguments) -> None:
    """Store the summary returned for each check request."""
    log_check_results(
        _read_requests(spark, args),
        _read_payloads(spark, args),
        args.output,
        Catalog(spark, args.database),
    )


@command("name", "--data", "--set", *RESULT_OPTIONS)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    query_func = discover_queries()[args.name]
    kwargs = {}
    parameters = _get_optional_parameters(query_func)
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SystemExit(f"{args.name} has no parameter {name!r}")
        kwargs[name] = ARGUMENT_PARSERS[parameters[name].annotation](raw_value)
    _save_or_show(query_func(spark, args.data, **kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(prog="tickerflow", description=__doc__)
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep table definitions in the Hive metastore",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for alternative in option:
                exclusive_group.add_argument(
                    alternative, help=OPTIONS[alternative]["help"]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_func in discover_queries().items():
            parameters = "".join(
                f" [{parameter}]" for parameter in _get_optional_parameters(query_func)
            )
            print(f"{name:32} {query_func.__doc__.splitlines()[0]}{parameters}")
    else:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"tickerflow {args.command}", hive=args.hive),
            args,
        )


def _get_optional_parameters(query_func: Query) -> dict[str, inspect.Parameter]:
    """Return a query's optional parameters, keyed by name."""
    return {
        name: p
        for name, p in inspect.signature(query_func).parameters.items()
        if p.default is not p.empty
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, schemas.REQUESTS, args.requests)


def _read_request_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_parquet(spark, schemas.REQUESTS, args.requests, args.batch_limit)


def _read_payloads(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, schemas.PAYLOADS, args.payloads)


def _quotes(spark: SparkSession, args: Arguments) -> QuoteLoader:
    if args.quotes:
        return STORED_RESULTS["quotes"](spark, args.quotes).quotes
    return lambda: compute_latest_fetch_stats(_read_payloads(spark, args))


def _get_persistent_catalog(spark: SparkSession, args: Arguments) -> Catalog:
    if spark.conf.get("spark.sql.catalogImplementation") != "hive":
        _log.warning(
            "without --hive, table definitions last only as long as this session"
        )
    return Catalog(spark, args.database)


def _quarantine(args: Arguments) -> str:
    return args.quarantine or f"{args.output.rstrip('/')}_quarantine"


def _run_stream(job: StreamJob, source_df: DataFrame, args: Arguments) -> None:
    await_queries([job.start(source_df, None if args.drain else args.interval)])


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save, mode="errorifexists")
    else:
        df.show(args.rows, truncate=False)
